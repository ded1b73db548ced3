"""End-to-end plans: each reads the stored tables from a folder and returns a DataFrame.

The functions take ``(spark, base_dir)`` where ``base_dir`` holds one Parquet
dataset per table (``meter_readings.parquet``, ``meters.parquet`` and so on).
"""
