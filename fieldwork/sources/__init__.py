"""Readers and writers: CSV tables, labelled text trees, archives, reports and keyed merges."""
