"""Readers and writers for input tables, CSV, upsert tables, models and scratch space."""
