"""DataFrame-to-DataFrame steps: staging, the fact, dimensions, joins, measures, reports, profiling and data tests."""
