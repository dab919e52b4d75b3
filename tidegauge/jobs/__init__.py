"""End-to-end jobs: streaming, backfills and maintenance of stored metrics."""
