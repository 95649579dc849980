"""Readers and writers: input tables, files, catalog tables and databases."""
