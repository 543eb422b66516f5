"""Column-expression helpers: everything here returns a ``pyspark.sql.Column``."""
