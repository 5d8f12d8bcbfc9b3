"""Silver layer: one validated, typed row per transaction, with derived features."""
