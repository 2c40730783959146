"""Runnable jobs: each reads the tables below a folder and returns its result DataFrame."""
