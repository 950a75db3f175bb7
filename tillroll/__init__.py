"""tillroll: retail point-of-sale analytics on Apache Spark.

Cleans raw till exports into a star schema, separates heavy accounts (B2B)
from ordinary customers (B2C), rebuilds and numbers orders, summarises sales,
segments customers by recency, frequency and monetary value, and computes the
data behind dashboard charts. Every operator is a function from DataFrames to
a DataFrame, so plans compose lazily and Catalyst optimises across them.
"""

__version__ = "0.1.0"
