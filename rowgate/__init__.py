"""rowgate: load, check, quarantine and publish tabular data with Spark.

Rules are native Spark column expressions; every job is a DataFrame plan that
Catalyst optimises, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
