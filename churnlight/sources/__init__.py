"""Readers and writers for tables, landing files, stage outputs, score files and the archive."""
