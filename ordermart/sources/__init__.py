"""Readers and writers: source tables, JSON exports, CSV reports and the warehouse."""
