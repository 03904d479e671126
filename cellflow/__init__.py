"""cellflow: Spark jobs for mobile-network SMS and call events.

The package lands nested JSON events from the two event topics, quarantines
malformed records, flattens the rest into partitioned silver Parquet, keeps
type-2 histories of subscribers and cell sites, and builds a star schema
(four dimensions and an event fact) with usage and revenue reports on top.

Layout:

* ``functions``  column expressions (parsing, keys, rating rules, codecs)
* ``sources``    readers for the source tables, bronze files, lookups, JDBC
* ``operators``  DataFrame -> DataFrame transforms (silver, history, gold)
* ``plans``      named jobs taking ``(spark, tables_dir)``; one per report
* ``streaming``  Structured Streaming jobs over the topic stream
"""

__version__ = "0.1.0"
