"""Ingestion of order deliveries into stored tables. Every job is safe to interrupt and rerun."""
