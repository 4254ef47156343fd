"""Named queries over a folder of tables: `query(spark, data_dir)` returns a DataFrame.

`fieldpace.schemas.TABLE_SCHEMAS` lists the tables. Queries that write output take an `output_dir`,
which defaults to a new folder under `spark.checkpoint.dir`.

A `.sql` file next to a query contains the equivalent DuckDB SQL. The tests compare their results.
"""
