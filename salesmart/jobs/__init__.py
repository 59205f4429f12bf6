"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

* ``reports``: the eight standard reports over the star built from the lines.
* ``model``: fact and dimension shaping, gapless ids, star build and load audit.
* ``operations``: joins, filters, aggregates, sorts, union and calendar functions.
* ``quality``: repeated lines, reused order numbers, orphan ids, unsold products,
  late arrivals.
* ``analytics``: trends, rankings, sketches, forecast, segments, cohorts.
* ``ingest``: conforming and validating the raw extracts.
* ``warehouse``: storing the star, reading it back, the report suite, ad hoc SQL.

Next to most jobs, a DuckDB statement over the same landed tables states what
the job returns; the tests compare the two.
"""
