"""DataFrame-to-DataFrame operators: lookups, summaries, checks, search, sync, routing."""
