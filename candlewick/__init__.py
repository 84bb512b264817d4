"""candlewick: lazy, distributed analytics over daily market price bars.

Every public operator takes and returns a Spark ``DataFrame`` and never
triggers an action, so operators chain with ``DataFrame.transform`` and
Catalyst plans the whole chain at once.  A bar table holds any number of
tickers; every window and aggregate is keyed by the series it belongs to
(a ticker, or a dashboard request), never by the whole table.

Sub-packages:

* ``sources``   -- readers and cleaners for raw downloads, the appended bar
  history, ticker universes and dashboard requests.
* ``functions`` -- column expressions shared by the operators: parsing,
  calendar keys, labels and null-safe statistics.
* ``operators`` -- the bar operators: features, candles, returns, profiles,
  top-k, alignment and correlation.
* ``plans``     -- the dashboard page run for every request at once, and
  the batch ingest / merge jobs.
* ``streaming`` -- Structured Streaming jobs over landed downloads and
  requests.
* ``sinks``     -- an atomically committed, versioned Parquet table.
"""

__version__ = "0.1.0"
