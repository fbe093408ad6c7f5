"""farelake: fare-observation analytics on Spark.

Landed result-page text becomes typed price observations; observations are
appended idempotently to a partitioned history; summaries, views, reports and
data-quality checks are DataFrame transformations over that history.
"""

__version__ = "0.1.0"
