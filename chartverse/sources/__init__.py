"""Data sources and sinks: input tables, CSV files, stored tables and providers."""
