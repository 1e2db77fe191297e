"""Readers and writers for tables, files and relational databases."""
