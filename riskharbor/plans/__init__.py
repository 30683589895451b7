"""Runnable jobs: each takes a Spark session and a folder of exported tables
and returns its result as a DataFrame, writing the stored tables it owns."""
