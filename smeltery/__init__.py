"""Bronze, silver and gold tables for bank transactions, built with Spark."""

__version__ = "0.1.0"
