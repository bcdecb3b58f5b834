"""Models trained on the samples: Spark aggregates the rows and applies the fitted coefficients."""
