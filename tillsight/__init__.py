"""Retail point-of-sale analytics on Spark.

Dashboard reports, sales and catalogue queries, stock-ledger reconciliation, session
concurrency, batch application of carts, stock changes and catalogue requests, data-quality
checks and Structured Streaming versions of the live figures. Every operator is a function
from DataFrames (plus explicit parameters such as an ``as_of`` instant) to a DataFrame.
"""

__version__ = "0.1.0"
