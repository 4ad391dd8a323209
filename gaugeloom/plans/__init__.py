"""Named queries. Each takes a SparkSession and a plant data directory, and returns a DataFrame.

The plant data directory contains the tables in :data:`gaugeloom.schemas.PLANT_TABLES` and is treated as read-only.
Queries that write tables or models use the cluster's shared directory and return what they wrote. The ``stream_*``
queries run the production streaming jobs with the entire table as their backlog.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, used as the reference in tests.
"""
