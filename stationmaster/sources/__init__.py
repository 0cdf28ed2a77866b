"""Reading stored tables and keeping them up (backup, reset, retention, layout)."""
