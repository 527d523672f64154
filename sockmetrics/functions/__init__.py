"""Column-level helpers used inside the jobs; all are built-in Spark expressions."""
