"""Model fitting and scoring: Spark ML stages and our own distributed fits."""
