"""salegrain: property-sale analytics on PySpark.

Landed sale lines (one line per lot, each repeating the sale's whole price)
become a sale-grain star schema, its data tests, measures and reports.

Subpackages: ``sources`` (landed files, later deliveries), ``functions``
(column expressions, exact medians, frame helpers), ``operators`` (staging,
fact, dimensions, joins, measures, reports, profiling, data tests), ``plans``
(jobs over a landed folder, the versioned store, SQL restatements) and
``streaming`` (marts maintained from a stream of landed files).
"""

__version__ = "0.1.0"
