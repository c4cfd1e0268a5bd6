"""Load, validate and query an online shop's order data on Apache Spark."""
