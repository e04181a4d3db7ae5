"""Data quality checks and profiling for file deliveries, the silver layer and reports."""
