"""Reports on the diagnostic logs."""
