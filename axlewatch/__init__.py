"""Locomotive sensor analytics on Spark: builds features, anomalies and reports from CSV logs."""
