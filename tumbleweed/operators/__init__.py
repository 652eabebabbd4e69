"""DataFrame operators: exact distributed median, windowed rollups, readings, lookups,
changelog reconciliation, lateness replay and dimension maintenance."""
