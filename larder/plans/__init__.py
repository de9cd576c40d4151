"""The warehouse itself.

* ``shred``: typed views of the staged tables.
* ``dimensions``, ``facts``, ``marts``: pure DataFrame builders.
* ``model``: the first full load as lazy DataFrames.
* ``loads``, ``staging_loads``: incremental loaders writing through a ``Warehouse``.
* ``reports``, ``quality``, ``catchup``: reports, staging checks, the daily catch-up.
* ``duckdb_sql``: independent DuckDB statements used as test oracles.
"""
