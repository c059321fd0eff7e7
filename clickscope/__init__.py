"""Click-log analytics on Spark.

Profiling, cleaning, feature building, historical click rates, tag selection
and a boosted-tree click model for mobile-ad impression logs. Every operator
takes and returns a Spark DataFrame built from built-in expressions, so
Catalyst plans it and the work is spread over the cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
