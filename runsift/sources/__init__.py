"""Data sources and sinks: datasets, message streams, stored tables and exports."""
