"""Spark runtime utilities shared by all jobs: sessions, scratch space and concurrent actions."""
