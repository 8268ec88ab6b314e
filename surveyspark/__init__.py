"""Spark-native analytics for multi-tenant customer-feedback (NPS) surveys.

The library turns the raw tables of a survey application (contacts, tags,
segments, campaigns, sends, responses, reason options, uploads) into the data
products the application needs: clean first responses, promoter/passive/
detractor counts, NPS and response rates, response listings and reports,
audiences and outboxes, contact imports and table maintenance snapshots.

Every operator is a pure function from DataFrames to a DataFrame built from
built-in Spark SQL expressions; every key includes ``tenant_id`` because ids
are local to a tenant.
"""

__version__ = "0.1.0"
