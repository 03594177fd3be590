"""Credit-default scoring on Spark: features, training, batch and stream scoring, monitoring."""
