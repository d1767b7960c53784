"""Streaming jobs that incrementally update stored tables as files arrive in the input tables.

A job processes the files added since its last run with the same ``out_dir`` and then returns its table.
With ``interval`` it keeps running instead. ``files_per_batch`` limits the size of each micro-batch.

Data points can arrive weeks late and must still be included, so none are dropped by a watermark. State is stored
in Parquet tables, and each micro-batch is idempotent, so it can be replayed after an interruption. The tables are
partitioned by day or by a hash bucket of the pool, and a micro-batch reads and writes only the affected partitions.
"""
