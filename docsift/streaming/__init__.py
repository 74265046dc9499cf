"""Structured Streaming jobs over answer logs and arriving filings."""
