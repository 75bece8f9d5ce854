"""Job entry points: each takes ``(spark, data_dir)``, reads a folder of input tables and returns a DataFrame.

A query that writes tables, logs or files puts them in a new folder under ``spark.checkpoint.dir``. To keep
the tables, call the underlying job in ``plans`` or ``streaming`` as the query does, but with your own paths.
"""
