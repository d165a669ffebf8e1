"""Column expressions. All use only Spark built-ins and return null for null input."""
