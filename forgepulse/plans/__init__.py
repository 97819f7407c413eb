"""Batch jobs that read and write tables: ingest, export, dashboard and table maintenance."""
