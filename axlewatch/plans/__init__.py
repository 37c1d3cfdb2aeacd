"""Batch jobs that apply operators to stored tables."""
