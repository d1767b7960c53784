"""Batch jobs and reports.

Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame, where ``data_dir`` holds the input
tables. Jobs that write output also take ``out_dir``, their workspace directory. All other parameters are
keyword arguments, exposed as command-line options of the same name.
"""
