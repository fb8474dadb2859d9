"""Ready-made jobs over the stored tables of a data directory.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns the result DataFrame.  Where a job's result can
be stated in SQL, the module carries that SQL (DuckDB dialect, tables as
views under their names) as a constant next to the job, for testing.
"""
