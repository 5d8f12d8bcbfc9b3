"""Models trained on Silver: fraud and anomaly scores, account segments and volume forecasts."""
