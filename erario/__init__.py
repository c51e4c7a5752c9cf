"""erario: public-finance analytics on Spark.

Lands messy municipal expense exports and revenue reports, turns them into
exact-decimal fact tables, checks them with data-quality rules, reconciles
stored snapshots with fresh portal fetches and produces yearly indicators.
Every job is a DataFrame plan; see README.md for the job list.
"""

__version__ = "0.1.0"
