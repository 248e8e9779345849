"""civicflow: Spark jobs that turn messy public data into clean tables and analyses.

The package is organised by what a piece of code works on:

- ``functions``: Column expressions (cleaning, parsing, geometry arithmetic).
- ``operators``: generic ``DataFrame -> DataFrame`` steps (dedupe, quality, metrics,
  time series, spatial joins and overlays).
- ``sources`` and ``sinks``: readers and writers (delimited text, JDBC, GeoJSON, versioned tables).
- ``plans``: the domain jobs composed from the operators (bond trades, collisions, complaints, ...).
- ``streaming``: Structured Streaming jobs over landed feed snapshots.
"""

__version__ = "0.1.0"
