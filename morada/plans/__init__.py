"""End-to-end jobs that read their input tables from `data_dir`.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write tables or models also
accept `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Where a job can be expressed in SQL, `<module>_sql.py` contains a DuckDB reference query, and the tests
compare the two results.
"""
