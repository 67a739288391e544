"""mdsync: master-data reconciliation on Spark.

Landed snapshot feeds of items, prices, customers, discount levels,
carriers, stores and stock are compared with the stored tables. Every
sync has one shape: normalise the feed, pick one row per key, diff it
against the stored rows, and emit inserts, updates, rejects and a run
summary. Everything is expressed with DataFrame operations so Catalyst
and AQE plan the shuffles, joins and pushdowns.
"""

__version__ = "0.1.0"
