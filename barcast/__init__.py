"""barcast: daily price analytics and forecasting as Spark DataFrame jobs.

Every operator takes and returns DataFrames and works on all tickers at
once: ``ticker`` is a grouping key, never a loop variable.  Sub-packages:

* ``barcast.functions`` - column expressions (date and number parsing,
  percent change, labels) built from Spark built-ins.
* ``barcast.sources`` - readers, ingestion, validation and sinks.
* ``barcast.operators`` - bar-table operators: slices, windows, statistics,
  padding, investment valuation, screening and request handling.
* ``barcast.models`` - forecasting models (random walk with drift, mean
  model, AR(1), automatic seasonal ARIMA, additive trend and seasonality).
* ``barcast.plans`` - ready-to-run jobs of the form ``job(spark, data_dir)``
  that read the standard tables of a data folder.
* ``barcast.streaming`` - Structured Streaming ingestion and upserts.
"""

__version__ = "0.1.0"
