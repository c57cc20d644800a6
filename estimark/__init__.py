"""estimark: statistical estimators and analytics jobs on Spark DataFrames.

Every estimator takes DataFrames and returns DataFrames.  Passes over rows run
as Spark SQL (aggregations, joins, windows); the driver only ever holds
parameter-sized summaries such as k x k cross-product matrices.
"""

__version__ = "0.1.0"
