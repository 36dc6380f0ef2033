"""Jobs over the landing tables; each ``(spark, root)`` function is one query."""
