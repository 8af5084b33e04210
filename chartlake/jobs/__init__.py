"""Batch jobs that read source tables and publish their output tables to a lake."""
