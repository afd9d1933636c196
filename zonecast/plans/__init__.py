"""Named queries over a directory of the standard tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries write to a new directory under
``spark.checkpoint.dir``, or under ``output`` if one is given. The ``*_sql`` modules provide
equivalent DuckDB SQL as an independent check.
"""
