"""Ingestion jobs for delivered reports, feeds and operational table extracts."""
