"""talentgrid: workforce hiring data jobs on Apache Spark.

Loads headerless CSV deliveries and JSON row batches into schema-registered
tables, backs tables up to Avro snapshots and restores them, and reports hires
per department, job and quarter. Every job is a DataFrame plan; Catalyst picks
the physical strategy.
"""
