"""shelfwise: a PySpark retail analytics warehouse.

Seven raw JSON feeds (orders, products, customers, stores, campaigns,
suppliers, employees) are loaded into bronze with lineage, cleaned and
deduplicated into silver entities, kept as dated and type-2 history, shaped
into a star schema for inventory and marketing performance, and reported on.
Every job is a function from DataFrames to a DataFrame made of built-in Spark
expressions, so Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
