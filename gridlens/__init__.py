"""Spark-native analytics for power and natural gas market data.

The package turns raw market tables (hub and node prices, load and weather
forecasts, renewable output, outages, forward settlements and gas storage
reports) into the datasets and studies a trading research desk uses:
day-ahead versus real-time spreads, forecast errors, nearby gas contracts,
forward-to-spot basis, seasonal norms and correlation reports.

Layout:

* ``sources``    declared schemas, table readers, ingest jobs and sinks
* ``functions``  calendar expressions and code lists
* ``operators``  reusable time-series, reshaping and statistics operators
* ``plans``      the market datasets and analyses, DataFrames in and out
* ``streaming``  incrementally maintained hourly price tables
* ``jobs``       path-taking entry points, one per dataset or study
"""

__all__ = ["jobs", "session"]
