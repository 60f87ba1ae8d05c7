"""General-purpose DataFrame operators not built into Spark, composed from joins, aggregations and windows."""
