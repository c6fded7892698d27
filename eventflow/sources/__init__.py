"""Typed table scans and raw message ingestion."""
