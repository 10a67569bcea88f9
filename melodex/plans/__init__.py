"""Plan-level helpers (storage, bounded joins, global ordering) and the named jobs."""
