"""Readers and writers for tables with explicit schemas, CSV extracts, snapshots and JSON reports."""
