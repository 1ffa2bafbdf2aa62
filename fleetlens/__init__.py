"""fleetlens: Spark-native analytics for telemetry from fleets of mobile robots.

Operators are plain functions from DataFrames to DataFrames, so they run unchanged on
stored tables and, where noted, on streaming DataFrames. Jobs in ``fleetlens.plans``
bind them to a folder of Parquet tables.
"""

__version__ = "0.1.0"
