"""DataFrame operators: each takes and returns DataFrames and stays lazy.

- ``cleaning``: repeated rows, date parsing, numeric coercion, quarantine.
- ``joins``: null-safe catalog and elasticity joins, their match diagnostics.
- ``features``: the master and feature tables.
- ``model``: the seeded split, the scaler and the boosted-tree demand model.
- ``reports``: counts, KPIs, distributions, recent lines, trends, lookups.
- ``forecasts``: current forecast issues and prices for forecast weeks.
- ``analysis``: price-rule analysis, competitor band, revenue-maximising price.
- ``freshness``: late sales loads and message delivery lag.
"""
