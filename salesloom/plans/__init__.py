"""Query plans shared across jobs, so that each join and aggregation is defined once."""
