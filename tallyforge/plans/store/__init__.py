"""Ingestion, data quality audits and sales analysis for retail order lines and customers."""
