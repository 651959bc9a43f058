"""Property-listing analytics on Spark.

Raw portal exports, stored search pages and API responses become bronze, silver
and gold tables; gold feeds market summaries, listing searches and a
boosted-tree price model. Everything runs as DataFrame / Spark SQL / Spark ML
jobs so that the same code serves a laptop and a large cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
