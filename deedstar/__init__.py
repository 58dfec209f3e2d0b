"""deedstar: a Spark-native property-sales warehouse.

Raw borough sale extracts are cleaned and typed into a staging table, joined to
a geocoder address lookup, and modelled as a star schema: a Type 2 property
history, a calendar and a sales fact.  Analytics, audits, enrichment,
incremental loads and streaming ingestion are all expressed as DataFrame
functions that run on a Spark cluster.
"""

__version__ = "0.1.0"
