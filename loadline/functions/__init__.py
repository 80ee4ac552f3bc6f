"""Column expressions. All use Spark's built-in functions and ignore the session's time zone."""
