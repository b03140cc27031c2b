"""Readers and writers for input tables, descriptors, landed pages and data lake storage."""
