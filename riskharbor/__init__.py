"""riskharbor: late-delivery risk analytics for shipment data on Spark.

The package turns raw order-line exports and event streams into supplier,
shipment and demand tables; derives smoothed late-delivery risk features;
trains, evaluates and applies a classifier with per-shipment explanations;
flags unusual suppliers; forecasts weekly demand with prediction bands; and
answers a set of KPI, ranking, alert and profiling reports.

Every operator is a function from DataFrames to DataFrames.  The
``riskharbor.plans`` modules compose them into runnable jobs that read a
folder of Parquet tables.
"""

__version__ = "0.1.0"
