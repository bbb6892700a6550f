"""Jobs that read the named input tables from a data folder, run the operators and store
their results under the session's shared storage folder. Each job function takes
``(spark, data_dir)`` and returns the stored result, read back as a DataFrame."""
