"""Models trained on historical data. Training runs in Spark; only the coefficients are collected from the cluster."""
