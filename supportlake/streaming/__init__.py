"""Structured Streaming jobs: message intake, CSV ingest, tool calls, tickets, index sync."""
