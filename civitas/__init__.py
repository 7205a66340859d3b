"""civitas: a Spark library for a municipal open-data warehouse.

Raw extracts (municipalities, elections, budget amendments, public works,
finances, demography, administration, employment, party memberships and the
load log) are read as DataFrames, cleaned and conformed into a star schema,
checked by declarative quality rules and summarised into marts.  Every job is
a composition of DataFrame operations so that Catalyst plans it and the work
is spread over the cluster.

Sub-packages:

* ``sources``   -- declared raw schemas, seeded dimensions, file readers.
* ``functions`` -- column expressions: name folding, trigrams, hashing,
  codes, dates, safe ratios, planar geometry.
* ``operators`` -- reusable DataFrame operators: latest row per key, merges,
  quality checks, fuzzy and spatial joins, connected components.
* ``plans``     -- the warehouse's queries and load jobs, one function per
  query taking ``(spark, tables_dir)``.
* ``warehouse`` -- snapshot publishing and the load audit log.
* ``streaming`` -- Structured Streaming versions of the amendment loads.
"""

__version__ = "0.1.0"
