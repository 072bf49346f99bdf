"""Named queries over a directory of accident tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that run a job use a
new directory under ``spark.checkpoint.dir`` and return the job's output. The ``*_sql`` modules provide
independent reference implementations in DuckDB SQL, which the tests compare with the Spark results.
"""
