"""entiflow: entity unification and analytics on Apache Spark.

Business records land from several source systems as JSON envelopes. entiflow
validates and maps them to one canonical, versioned ``entities`` table and
answers analytical questions over it: period-by-segment metrics, rankings and
percentiles, monthly growth trends, hierarchy paths over relationship edges,
cross-system duplicate detection by trigram similarity, and guarded read-only
SQL. Every job is a Spark DataFrame plan; nothing passes whole through the
driver.
"""

__version__ = "0.1.0"
