"""Column expressions that use Spark's built-in functions. All are independent of the session time zone."""
