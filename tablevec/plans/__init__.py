"""Job definitions. Each job takes a Spark session and a table source and returns a DataFrame.

Jobs that persist data take a directory: `index` for a vector table, `output` for anything else.
If it is omitted, they use a new directory under `spark.checkpoint.dir`. Each package's `sql` module
holds DuckDB reference queries that give the exact results the tests compare against.
"""
