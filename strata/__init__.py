"""strata: layered rating tables on Spark.

Raw extraction snapshots are deduplicated and upserted by key into staged
tables, aggregated into curated tables, checked by quality suites and served
to SQL.  Everything is expressed with the public DataFrame API so Catalyst
plans it and the work spreads over the cluster.

Subpackages:

* ``sources``   readers and writers: CSV, JDBC, Parquet, versioned tables.
* ``operators`` generic table operators: keyed dedup, upsert, quality checks,
  profiling, sketches, catalog registration.
* ``functions`` column expressions shared by the operators.
* ``plans``     the rating-domain jobs built from the operators.
* ``streaming`` Structured Streaming versions of the staging and curated jobs.
"""

__version__ = "0.1.0"
