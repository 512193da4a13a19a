"""Wearable health and activity analytics on Spark.

The package turns exported activity, daily-health and payload tables for a
whole population of athletes into the KPI, goal and report views that a
dashboard reads. Operators are plain ``DataFrame -> DataFrame`` functions
made of built-in Spark expressions; ``vitals.jobs`` runs them over a folder of
Parquet tables.
"""

__version__ = "0.1.0"
