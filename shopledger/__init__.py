"""shopledger: retail order analytics on Spark.

Revenue and margin reporting, growth and ranking, cohorts and RFM, payment
reconciliation, stock cover, data-quality checks and set-based change jobs
over five retail tables (products, customers, order headers, order lines,
payments) plus an order status audit log and three change feeds.

Every analysis is a function from DataFrames to a DataFrame; money stays in
exact decimals and is rounded half away from zero only at the end.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
