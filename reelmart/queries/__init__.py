"""Job entry points over a directory of extracts: ``query(spark, source_dir) -> DataFrame``.

Queries that write tables use scratch storage and return the data read back from it. Each module
has a companion ``<module>_sql.py`` with equivalent DuckDB SQL, which the tests compare against.
"""
