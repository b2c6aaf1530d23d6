"""Jobs and analyses exposed as functions with the signature ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains the Parquet tables described by `dataset.Dataset`. Queries that need files
or a store create them in scratch space and never write to ``data_dir``.

Each module's companion ``<module>_sql`` holds the equivalent DuckDB SQL, used as a test reference.
"""
