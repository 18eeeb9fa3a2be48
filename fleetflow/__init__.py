"""fleetflow: ride-hailing fleet analytics on Spark.

From the GPS ping and ride event topics (or their recorded copies) it
measures supply and demand per zone, detects and prices surges, matches
requests to drivers, produces the notification, pricing, dashboard and
dispatch feeds, and keeps a bronze / silver / gold Parquet lake.

Every job is a plain DataFrame plan: built-in Spark SQL expressions,
joins, aggregations, windows and Structured Streaming state.
"""

__version__ = "0.1.0"
