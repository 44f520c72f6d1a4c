"""breachboard: security-incident analytics as Spark DataFrame jobs.

The library validates, cleans and reports on a star schema of security
incidents (one fact table, three dimensions) plus a raw feed of later
incident deliveries. Every operator is a lazy ``DataFrame -> DataFrame``
transformation built from Spark's own functions, so Catalyst plans it and
the work scales with the cluster.

Layout:

* ``model``       schemas, keys, the four-table ``Model`` and default rules
* ``sources``     reading tables and CSV files, writing snapshots and extracts
* ``functions``   column expressions (sentence case, pattern rules, dates, maths)
* ``operators``   integrity checks, cleaning, reports, analytics, sketches, ML
* ``plans``       multi-step jobs that write durable outputs
* ``streaming``   Structured Streaming jobs over the incident feed
* ``jobs``        one callable per named query, taking ``(spark, root)``
"""

from breachboard.model import Model

__all__ = ["Model"]
