"""fleetcast: capacity analytics for GPU clusters on Spark.

The package turns raw cluster trace tables (jobs, tasks, worker runs, sensor
readings and machine specs) into per-pool timelines of used, reserved and
queued GPUs, resamples them into a half-hour forecasting feature table,
fits 0.95-quantile forecasters of next-day peak demand, prices their waste
and shortage, and profiles saturation and seasonality.

Every operator is a function from DataFrames to a DataFrame; nothing pulls
input rows to the Spark driver.
"""

__version__ = "0.1.0"
