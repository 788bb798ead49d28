"""The named queries and file-to-file jobs, one module per line table.

Every query is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding the tables as ``<name>.parquet``.  Jobs that write files take
an optional output folder and otherwise write under the session's shared
checkpoint folder.
"""
