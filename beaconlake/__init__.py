"""beaconlake: web access-log and beacon clickstream analytics on Spark.

Raw nginx lines become typed tables, tracking events are recovered from
request query strings, page views are counted per event-time minute, and
results are delivered to topics, daily indices or JSON-lines files. Every
operator is a DataFrame transformation of built-in expressions, so the same
code serves batch backfills and Structured Streaming jobs.
"""

__version__ = "0.1.0"
