"""Gold layer: reports and dashboard metrics aggregated from Silver."""
