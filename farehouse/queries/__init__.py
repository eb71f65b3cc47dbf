"""Job entry points over a directory of Parquet tables: ``query(spark, data_dir) -> DataFrame``.

The input directory is never modified. Jobs that write output use a new directory under
``spark.checkpoint.dir``, which lasts until the application ends. For a persistent lake or
warehouse, use the CLI or the underlying modules.
"""
