"""ledgerline: rule-driven batch jobs over card, loan and staff records on Spark.

Layers:

* ``sources``   - schema-checked table reads and versioned, all-or-nothing writes.
* ``functions`` - column expressions (ids, names, dates, rule tests, exact money).
* ``operators`` - reusable table operators (band lookups, totals, gates, ...).
* ``plans``     - the business jobs, each a DataFrame-in / DataFrame-out function
                  plus a ``*_job(spark, base, ...)`` wrapper that reads a folder of tables.
* ``streaming`` - incremental loads of card movements with restart-safe progress.
"""

__version__ = "0.1.0"
