"""orderlens: marketplace order analytics on Spark.

Loads raw marketplace extracts (orders, customers, order lines, payments,
reviews, products, sellers, category names) into clean tables and computes
the sales, loyalty, delivery and review reports over them as Spark
DataFrame jobs.
"""

__version__ = "0.1.0"
