"""dqlens: data-quality analytics on Spark.

Builds analytical marts from raw shop exports, evaluates data-quality checks over any
DataFrame, keeps check results as a run_date-partitioned history and reports quality
scores, check coverage, trends and issues from that history.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans, prunes and distributes the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
