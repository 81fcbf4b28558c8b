"""ticklake: exchange trade-data processing and walk-forward forecasting on Spark.

The library turns raw exchange files (daily trade lines, daily index-level
lines, symbol lists, file manifests and grouped trade records) into
per-second and per-minute bars, company record files and rolling two-lag
forecasts. Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst plans, prunes and distributes it.

Sub-packages:

* ``functions``  column expressions (dates from paths, minute buckets,
  symbol cleaning, plain number text, the ordered pairwise fold)
* ``sources``    table loading and typed scans of the raw inputs
* ``operators``  bars, universes, records, series, forecasts, data checks
* ``sinks``      text and Parquet writers with no-overwrite and resume rules
* ``plans``      end-to-end jobs over a folder of input tables
* ``streaming``  continuous versions of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
