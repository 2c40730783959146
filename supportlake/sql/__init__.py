"""SQL functions over the shop tables, for per-key use from SQL."""
