"""End-to-end queries over a dataset folder, each a function of ``(spark, data_dir)``.

A plan connects sources to a report, model or job with its default settings. Plans that write tables
use a new folder under ``spark.checkpoint.dir`` and return the written data.
"""
