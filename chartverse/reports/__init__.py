"""Read-only reports on the charts, the stores and the providers."""
