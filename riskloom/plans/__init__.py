"""Credit risk jobs and their business rules.

A job takes ``(spark, data_dir)``, where ``data_dir`` contains one ``<table>.parquet`` per input, and returns a
DataFrame. Jobs that also write reports take an optional ``output_dir``, which defaults to a new
directory under the session's shared checkpoint directory.
"""
