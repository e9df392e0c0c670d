"""Row-level column expressions that require no separate table scan."""
