"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

A data folder holds one Parquet file per table (``trip_records``,
``trip_lines``, ``trip_files``, ``taxi_zones``).  Jobs that store tables,
models or streaming checkpoints keep them under the session's shared
checkpoint folder (see :mod:`cabmetrics.session`).
"""
