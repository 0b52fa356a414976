"""pricewise: retail repricing on Apache Spark.

Cleans and joins point-of-sale, catalog and price-elasticity tables, derives
demand features, trains a boosted-tree demand model with Spark ML and turns
predicted demand, stock and elasticity into recommended prices.  The same
DataFrame functions serve historical tables and live transactions read with
Structured Streaming.

Subpackages:

- ``sources``: declared schemas, table readers and writers, the workspace.
- ``functions``: Column-level building blocks (flags, cent rounding, the
  price rule, calendar parts).
- ``operators``: DataFrame -> DataFrame operators (cleaning, joins, features,
  the demand model, reports, forecasts, price analysis).
- ``streaming``: message decoding, event scoring and live figures.
- ``plans``: whole jobs that read tables from a folder, write their stage
  outputs and return a DataFrame.
"""

__version__ = "0.3.0"
