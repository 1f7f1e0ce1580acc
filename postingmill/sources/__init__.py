"""Readers and writers for the landing zone, the stored tables and relational databases."""
