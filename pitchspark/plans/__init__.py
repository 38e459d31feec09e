"""Runnable jobs: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding one Parquet file per delivered table
(``fixtures.parquet``, ``match_events.parquet``, ``odds_feed.parquet``, ...).
"""
