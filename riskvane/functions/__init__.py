"""Column-level helpers, all implemented as native Spark expressions."""
