"""Multi-job pipelines: the daily run, backfills and point-in-time refreshes."""
