"""Retail sales analytics on Spark.

The library turns a raw order delivery into a star-schema warehouse and the
reports a sales dashboard needs:

* ``plans.cleaning``   - typed, repaired, de-duplicated staging rows and the
  checks that describe what the cleaning removed.
* ``plans.star``       - customer, product, salesperson, date and location
  dimensions, the sales fact and the published cleaned sales.
* ``plans.incremental``- merging a new delivery into an existing warehouse,
  published atomically and restartable.
* ``plans.audits``     - key, null, reference, length and mapping audits.
* ``plans.reports``    - the dashboard's measures and report tables.
* ``plans.analytics``  - sketches, cohorts, identity clusters, forecasting,
  a return-risk model and value segments.
* ``streaming``        - the same cleaning and daily revenue as streams.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
