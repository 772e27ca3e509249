"""ledgerlens: business-analytics jobs on Spark.

Growth accounting for billing accounts, point-of-sale order and line facts with
effective-dated dimensions, consumption and refund reports, delivery-order
exploration tables and lead-conversion models, all written as DataFrame, window,
Structured Streaming and ``pyspark.ml`` jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
