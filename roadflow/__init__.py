"""roadflow: Spark-native analytics for freeway loop-detector data.

Every operator is a function from DataFrame to DataFrame that handles all
stations at once; only ``roadflow.sources`` and the job plans touch paths.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
