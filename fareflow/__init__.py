"""fareflow: taxi-trip warehouse and analytics on Spark.

The package turns monthly trip files and a zone lookup into a validated,
outlier-trimmed trip warehouse and reports on it. Every transformation is a
DataFrame function built from Spark's own expressions, so the same code runs
on a laptop session or a large cluster.

Layout:

* ``functions`` - column expressions (duration, hour, day type, labels, rounding).
* ``sources``   - schemas, readers for trips, zones and the landing catalog.
* ``operators`` - reusable DataFrame operators (cleaning, joins, windows,
  quality checks, approximate aggregates, graph ranking, sessions).
* ``plans``     - reports, the warehouse lifecycle, models and one job per query.
* ``streaming`` - Structured Streaming jobs over arriving trip rows and files.
"""

__version__ = "0.1.0"
