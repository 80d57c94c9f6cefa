"""spoofscope: spoofing detection for satellite-navigation receiver logs on Spark.

The package turns raw, dirty receiver tracking rows into per-epoch feature
tables, trains class-weighted boosted-tree ensembles on time-blocked folds,
tunes a decision threshold and scores new logs. Every stage is a DataFrame
operator built on Spark SQL and Spark ML, so the same code runs on a laptop
and on a large cluster.

Sub-packages:

* ``functions``  - column expressions (number parsing, signal metrics, wavelet entropy)
* ``sources``    - table readers and writers, the model bundle
* ``operators``  - DataFrame -> DataFrame building blocks
* ``plans``      - end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  - Structured Streaming versions of the live jobs
"""

__version__ = "0.1.0"
