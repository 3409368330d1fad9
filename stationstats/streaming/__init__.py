"""Incremental ingest of landed files and the download-window ledger."""
