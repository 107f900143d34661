"""Ready-made jobs over a folder of Parquet tables.

Each job is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding one ``<table>.parquet`` per input table. Jobs that write
files use fresh folders under the session's checkpoint root.
"""
