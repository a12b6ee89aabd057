"""Smart water meter analytics on Spark: consumption facts, bill projections, leak and high-usage alerts."""
