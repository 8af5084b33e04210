"""Readers and writers for source tables, Bronze files, lake tables and shared scratch space."""
