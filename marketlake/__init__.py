"""marketlake: cleaning, warehousing and analysis of online-marketplace order data on Apache Spark.

Every job is a plain function from DataFrames to a DataFrame built from Spark built-ins, so
Catalyst can prune columns, push filters into the Parquet scan and plan the shuffles.
"""

__version__ = "0.1.0"
