"""Readers and writers for export files, stored tables, the catalog and scratch space."""
