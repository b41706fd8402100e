"""quarry: sales and workforce analytics as lazy Spark DataFrame jobs.

Reports are plain functions from DataFrames to a DataFrame. They never collect
rows to the driver; Spark plans, shuffles and runs them on the cluster.
"""

__version__ = "0.1.0"
