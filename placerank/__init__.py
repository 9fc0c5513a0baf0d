"""placerank: rank places against a person's preferences with Spark.

The package is a set of DataFrame-to-DataFrame building blocks and the jobs
composed from them:

* ``sources``   - declared table schemas, CSV loads with validation, sinks.
* ``functions`` - column expressions (price parsing, seasons, distances, ...).
* ``operators`` - generic relational building blocks (normalisation,
  nearest-neighbour join, salted top-k, outer merge, global positions).
* ``plans``     - the jobs: scoring and ranking, climatology, listing ingest.
* ``streaming`` - the incremental versions of ingest and weather statistics.

Every job takes a ``SparkSession`` and the folder holding the input tables and
returns a lazy DataFrame; jobs that write take their output folders as
arguments or place them under the session's shared work folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
