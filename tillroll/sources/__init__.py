"""Table I/O: declared schemas, target tables with atomic writes, and delimited extracts."""
