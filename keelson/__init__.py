"""keelson: tabular profiling, feature preparation, classification and
ensemble scoring for passenger-manifest style data, on Spark DataFrames and
``pyspark.ml`` pipelines."""

__version__ = "0.1.0"
