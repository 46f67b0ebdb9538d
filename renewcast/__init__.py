"""renewcast: subscription-retention analytics on Apache Spark.

From a club's membership exports (contracts, members, cancellations, gate
visits, outreach calls, a later contract export and a consumer price grid)
the library cleans the records, labels renewals, matches events to contract
periods, derives usage, price, household and history features, fits and
tunes renewal models with MLlib, scores expiring contracts into call lists
and backtests those scores against later outcomes.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, joins, aggregations and windows, so Catalyst plans
and distributes the work.  ``renewcast.plans`` holds ready-made jobs that
take ``(spark, data_dir)`` and read the exports from a folder.
"""

__version__ = "0.1.0"
