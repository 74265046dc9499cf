"""Column expressions and small per-row helpers used inside Spark tasks."""
