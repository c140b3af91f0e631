"""Jobs that write to target tables. Commits are atomic per target, and interrupted jobs can be restarted."""
