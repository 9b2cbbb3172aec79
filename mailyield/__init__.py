"""Email-campaign performance analytics on Spark.

From a drop-level results export and a few hand-kept lookups, the library
computes revenue and click-through metrics over trailing windows, flags
offers and creatives that lose money, lists the scheduled drops that still
use them, and grades each account's monthly health from rolling trends.
"""
