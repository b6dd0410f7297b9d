"""examlake: assessment analytics on Apache Spark.

Question banks, tests, sittings, rosters, sessions and marks are
plain Spark DataFrames.  Every operator in this package is a function from
DataFrames to DataFrames built on Spark's public DataFrame API, so Catalyst
plans, prunes and pushes down the whole job, and nothing is collected to the
driver.
"""

__version__ = "0.1.0"
