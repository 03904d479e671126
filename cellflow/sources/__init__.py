"""Readers: source tables by name, bronze files, JSON lookups and JDBC."""
