"""Output sinks. Writes to files, tables and the search index are idempotent, so a stream can safely replay a batch."""
