"""Named jobs over a folder of tables: each takes ``(spark, tables_dir)`` and
returns the job's result as a DataFrame. DuckDB SQL stating the result of the jobs whose
result can be stated in SQL sits beside them as ``*_SQL`` constants, written
for DuckDB over views named after the tables."""
