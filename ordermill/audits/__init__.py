"""Audits for data quality issues and for rows that the summaries silently drop."""
