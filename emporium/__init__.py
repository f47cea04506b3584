"""emporium: Spark-native batch ETL and analytics for marketplace order data.

The package reads the raw exports of an online marketplace (customers, orders,
order lines, payments, reviews, products, sellers, locations and a category name
map), profiles and cleans them, audits the keys that link them, builds fact
tables and metrics, and publishes the results to CSV folders and SQL tables.

Layers:

* ``functions``  column expressions (date parsing, money, day counts, geometry)
* ``sources``    raw table reading, CSV and SQL-table sinks
* ``operators``  generic DataFrame operators (cleaning, profiling, joins)
* ``plans``      the marketplace model: cleaned tables, facts, metrics, reports
* ``streaming``  Structured Streaming jobs over the same tables
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
