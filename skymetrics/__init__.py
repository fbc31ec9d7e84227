"""skymetrics: weather-observation analytics on Spark.

Batch and streaming jobs that turn landed weather API responses and broker
messages into typed observations, comfort metrics (heat index, dew point,
wind chill), hourly and daily statistics, validated history tables and
latest-conditions views.  Every transform is a DataFrame -> DataFrame or
Column -> Column function, shared by the batch and the streaming jobs.
"""

__version__ = "0.1.0"
