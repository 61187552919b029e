"""Column expressions using only Spark built-ins. Arguments are column names or SQL expressions."""
