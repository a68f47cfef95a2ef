"""End-to-end jobs composed of sources, operators and streams.

Every job is called as ``job(spark, data_dir, store_dir=None, **options)`` and returns a DataFrame.
``data_dir`` holds the read-only input tables. Jobs write to ``store_dir``, whose tables take precedence
over the input in later jobs; see :class:`playlens.sources.store.Store`.

Each ``<name>_sql`` module holds the DuckDB reference queries used to test the jobs in ``<name>``.
"""
