"""shoplens: retail order analytics on Spark DataFrames.

Raw order exports arrive as text. shoplens profiles and cleans them and derives
sales, refund, customer, RFM, traffic, fulfilment and reconciliation tables.
Every result is a lazy DataFrame built from Spark's own expressions, so the
optimizer prunes columns, pushes filters to the scan and plans the shuffles.

Three input profiles are supported:

* detail orders: one order with one product per row, first row per order id wins;
* order-level platform exports: one row per order, no products or users;
* uploaded order lines: many lines per order, only identical lines merge.
"""

__version__ = "0.1.0"
