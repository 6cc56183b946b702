"""tillcast: retail demand analytics and forecasting on Apache Spark.

The library turns a daily store x product sales table into clean panels,
model features, baselines, boosted-tree and additive forecasts, backtests and
streaming error logs.  Every function is a DataFrame -> DataFrame step, so the
work stays inside Spark's optimizer and scales with the cluster.
"""

from tillcast import schema

FEATURES = schema.FEATURES
KEY = schema.KEY
SERIES_KEY = schema.SERIES_KEY

__all__ = ["FEATURES", "KEY", "SERIES_KEY"]
