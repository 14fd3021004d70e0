"""rollstream: keyed batch and streaming computation on Spark DataFrames.

The package turns raw text lines, broker records and user rows into typed
records, counts and joins them, keeps per-record running aggregates per key,
routes rows to several outputs, iterates until a condition holds, and writes
text, changelog and JDBC outputs.  Every function takes and returns
DataFrames; nothing is collected to the driver.

Modules:

- ``sources``: table, text, broker and generated inputs, batch and stream.
- ``functions``: column expressions for strict parsing, splitting, JSON and
  output line formats.
- ``operators``: filters, joins, totals, running aggregates, routing,
  iteration and sketches.
- ``streaming``: stateful per-record aggregation, changelog publishing and
  stream runners.
- ``sinks``: text, delimited, fan-out and JDBC writers.
- ``plans``: the jobs themselves, each composed from the modules above.
"""

__version__ = "0.1.0"
