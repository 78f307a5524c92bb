"""Ready-to-run jobs over a folder of Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write also take an
``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
