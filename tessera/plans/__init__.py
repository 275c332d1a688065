"""Named jobs over the project's tables.

Each job is a function ``(spark, root)`` where ``root`` is the folder holding the tables as
``<name>.parquet``; it returns the job's result as a DataFrame. Jobs whose result is a stored
table write it under the session's shared checkpoint folder and return the stored copy.
"""
