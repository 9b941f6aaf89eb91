"""Reports on run times and volume."""
