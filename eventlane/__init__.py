"""eventlane: monthly loading and analysis of web user-activity events on Spark.

The package turns delivered monthly CSV files of user events into a clean,
keyed, partitioned target table, and reports on that table.  Everything is
expressed with Spark DataFrame / SQL / Structured Streaming operations so the
same code runs on a laptop and on a large cluster.

Sub-packages
------------
functions   column expressions: timestamp parsing, company from email, tag lists, content ids
sources     reading the project tables, the landing area, staged batches, JDBC delivery
operators   reusable DataFrame -> DataFrame building blocks (duplicates, constraints,
            upsert, event sequences, exact percentiles)
plans       whole jobs: process / load a month, quarantine, backfill, audits, load requests
reports     analytics over the target table
streaming   Structured Streaming jobs over landed files
"""

__all__ = ["functions", "sources", "operators", "plans", "reports", "streaming"]
