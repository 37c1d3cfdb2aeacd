"""Readers and writers: CSV logs, stored Parquet tables and scratch space."""
