"""Readers and writers: input tables, CSV exports, workbooks and layer tables."""
