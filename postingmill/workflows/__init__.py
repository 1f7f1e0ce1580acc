"""Batch workflows that write data: ingest, load, merge, publish and export."""
