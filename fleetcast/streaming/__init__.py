"""Structured Streaming jobs and the per-batch Parquet stores behind them."""
