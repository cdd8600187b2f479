"""Seasonal retail demand analytics and forecasting on Spark.

``plans`` and ``streaming`` contain the runnable jobs. Jobs are composed from ``operators`` and
``models``, which take and return DataFrames, and use ``sources`` for I/O.
"""

__version__ = "0.1.0"
