"""linebatch: batch and streaming analytics over landed text lines, on Spark.

The package turns raw line tables (one row per line of a landed text file) into
word counts, averages, de-duplicated line sets, total orders with global
positions, equi-joins and kinship graph reports.  Every operator is a
``DataFrame -> DataFrame`` function made of built-in Spark expressions, so
Catalyst plans the work and Spark distributes it.

Layout:

* ``functions``  column expressions: tokenizing, strict integer parsing, splits.
* ``sources``    table readers, line parsers with quarantine, tab-separated writers.
* ``operators``  reusable table operators (text, relational, ordering, graph, sketches).
* ``plans``      the named queries and file-to-file jobs over the line tables.
* ``streaming``  Structured Streaming and incremental versions of the jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
