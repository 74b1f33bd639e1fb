"""Trip analytics on Spark.

Batch analysis of street-hail taxi and app rideshare trip records: landing
profiles, rule-based cleaning with per-month outlier fences, repeatable
samples, weather enrichment, time series, distributions, correlations, zone
rankings, zone geometry for maps, fleet ratios and linear fare models.

Every operator is a function from DataFrames to a DataFrame, built from
``pyspark.sql`` and ``pyspark.ml``; trip rows never travel to the driver.
"""

__all__ = ["feeds"]
