"""End-to-end jobs over the lake tables; each takes ``(spark, root)``."""
