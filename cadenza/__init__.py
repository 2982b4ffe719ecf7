"""cadenza: Spark-native cleaning, enrichment and profiling of music catalogue data.

The package is a set of plain functions from DataFrame to DataFrame:

* ``sources``   reads and writes the raw inputs (Parquet, CSV, JDBC, landed API responses);
* ``functions`` builds column expressions (null tokens, text keys, dates, labels, JSON fields);
* ``operators`` composes them into reusable steps (deduplication, joins, quantiles, profiles);
* ``plans``     wires the steps into the jobs a data team runs (clean, merge, publish, reports);
* ``streaming`` keeps the artist table current from responses as they land.
"""

__version__ = "0.1.0"
