"""Named jobs. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the source tables as ``<name>.parquet``.
Jobs that must write (histories, silver, bronze, warehouse) write under a
new folder in the cluster's shared folder (``spark.checkpoint.dir``) and
return what they wrote, read back.
"""
