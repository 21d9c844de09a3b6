"""textmood: opinion analysis of large collections of short posts on Spark.

Subpackages: ``functions`` (column expressions), ``operators``
(DataFrame -> DataFrame steps), ``sources`` (inputs, results, models),
``plans`` (analyses, reports and jobs over a folder of tables) and
``streaming`` (scoring posts as they arrive).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
