"""Named queries on the standard tables, each a function of ``(spark, table_dir)``.

``table_dir`` contains one ``<name>.parquet`` per table. Queries that write data use a scratch
directory that exists for the lifetime of the application; to persist outputs, use
:func:`churnlight.jobs.run.run`. Where a result can be expressed in plain SQL, a sibling ``*_sql``
module holds the DuckDB reference query, and the tests compare the two.
"""
