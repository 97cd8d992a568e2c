"""shoplens: e-commerce event analytics on Apache Spark.

Batch and streaming jobs over the feeds of an online shop: trending items and
pages over sliding windows, page views and unique visitors, marketing and ad
statistics with a click-fraud cap, failed-login detection, order payment
timeouts and payment reconciliation.

Every operator is a function from DataFrame to DataFrame built on Spark SQL;
``shoplens.plans`` wires them into jobs that read the feed tables of a folder.
"""

__version__ = "0.1.0"
