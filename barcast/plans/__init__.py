"""Ready-to-run jobs: ``job(spark, data_dir) -> DataFrame``.

Each job reads the standard tables of ``data_dir`` (one Parquet file per
table: ``exchange_bars``, ``quote_downloads``, ``symbol_listing``,
``close_history``, ``analysis_requests``) and returns its result lazily.
Jobs whose purpose is to write a table write it below the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
