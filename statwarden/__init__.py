"""Statistics maintenance analytics for a fleet of database servers, on Spark.

From catalog snapshots, workload-store metrics, the maintenance command log and
captured trace events, the package decides which statistics are stale and worth
refreshing, reconstructs past maintenance runs, runs diagnostic checks, grades
servers, compares them across the fleet and produces pseudonymised, shareable
results.

Layout:

* ``sources``   typed readers for the input tables and the log parsers
* ``functions`` reusable column expressions (versions, patterns, tokens, time)
* ``operators`` DataFrame-to-DataFrame operators, one module per area
* ``plans``     jobs that wire the tables of one folder to the operators
* ``streaming`` Structured Streaming jobs for live monitoring
"""

__version__ = "0.1.0"
