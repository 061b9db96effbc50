"""Jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds the source tables as ``<name>.parquet``. Derived tables
that several jobs share (the clean transaction table, the feature table)
are written once per session to the shared folder and read back.
"""
