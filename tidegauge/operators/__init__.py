"""DataFrame-to-DataFrame profiling operators, independent of any specific table, source or sink."""
