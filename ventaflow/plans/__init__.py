"""Feed pipelines and the named queries built from them.

Each query function takes ``(spark, folder)``: the folder holds the raw-line
tables as ``<name>.parquet``. Pipelines are plain DataFrame functions, so a
query is one Catalyst plan from the scans to its result.
"""
