"""Named queries over a directory of standard tables.

Every query is a function of ``(spark, data_dir)``. If a query can be expressed in SQL, the sibling
``*_sql`` module defines its DuckDB reference SQL under the query's name in uppercase.
"""
