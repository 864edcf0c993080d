"""Data quality checks: declarative tests, cross-layer reconciliation and profiling."""
