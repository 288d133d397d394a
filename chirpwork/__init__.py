"""Analytics of social-media post tables on Spark.

Readers in `sources`, column expressions in `functions`, DataFrame
operators in `operators`, ready-made jobs over a data folder in `plans`,
and continuous jobs in `streaming`.
"""
