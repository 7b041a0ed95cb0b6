"""feedyard: incremental, idempotent ingestion and analysis of ad-server feed deliveries on Spark.

Raw feed text (impressions and clicks, conversions, rich-media interactions and ID-to-name
dimension files) is parsed by each file's own header, typed to stored widths, routed by
advertiser, de-duplicated first-delivery-wins and appended to Parquet tables, with a ledger
of processed files and a day-based retention rule.  Every step is a DataFrame transformation
so that Catalyst plans, prunes and distributes it.
"""

__version__ = "0.1.0"
