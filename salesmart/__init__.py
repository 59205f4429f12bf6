"""salesmart: a Spark-native sales star-schema warehouse.

It reads order and product extracts, validates and conforms them, models them
as a star (a sales fact with product, date and customer dimensions) stored in
Parquet, and answers ad hoc SQL and standard revenue, profit, customer, trend
and data-quality reports, all as DataFrame jobs that scale with the cluster.
"""

__version__ = "0.1.0"
