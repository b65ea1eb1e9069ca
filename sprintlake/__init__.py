"""Clean, profile and summarize messy athlete-testing feeds with Spark.

Subpackages:

* ``functions`` -- column transforms for raw text fields (trimming, number
  parsing, packed draft and player fields);
* ``operators`` -- generic DataFrame operators (projections, filters,
  unpivot, grouped summaries, exact and approximate order statistics,
  ranking);
* ``sources`` -- delimited-file readers and writers, catalog tables, landed
  line tables and the shared output location;
* ``plans`` -- the cleaning, profiling and analysis jobs over the feeds;
* ``streaming`` -- incremental versions of the cleaning and summary jobs.
"""

__version__ = "0.1.0"
