"""trendlines: trend and mention analytics over streams of short posts, on Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (readers, feed
parsing, CSV files and text reports), ``operators`` (DataFrame operators),
``plans`` (the jobs, one function of (spark, folder) each) and ``streaming``
(Structured Streaming jobs and their idempotent sinks).
"""

__version__ = "0.1.0"
