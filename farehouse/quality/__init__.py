"""Read-only data quality audits of the export files, the feed and the silver table."""
