"""End-to-end jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the ``<table>.parquet`` files. Jobs that
store results (feature tables, stores, bundles) write under the session's
shared ``spark.checkpoint.dir``.
"""
