"""Jobs.  Each module holds DataFrame-level building blocks and, for each
report or build step, a job function ``name(spark, data_dir)`` that reads the
input tables from ``data_dir`` and returns the result as a DataFrame."""
