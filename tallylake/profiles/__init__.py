"""Account profiles: per-account spending baselines and their change history."""
