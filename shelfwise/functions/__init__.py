"""Column-level building blocks: field access, parsing, cleaning and keys.

Everything here returns a :class:`pyspark.sql.Column` built from Spark
built-ins, so it stays inside whole-stage code generation.
"""
