"""cauce: payments and sensor analytics on Spark.

Every operator is a function from DataFrame to DataFrame that Catalyst plans as
one lazy query; jobs in :mod:`cauce.plans` compose them over parquet tables,
JDBC sources and Kafka topics.
"""

__version__ = "0.1.0"
