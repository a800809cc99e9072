"""B2B marketing analytics on Apache Spark.

``functions`` provides column expressions, ``operators`` and ``models`` work on DataFrames,
``sources`` reads and writes tables, and ``plans`` and ``streaming`` compose them into runnable jobs.
"""

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig

__all__ = ["DEFAULT_CONFIG", "MarketingConfig"]
