"""Readers and writers: typed tables, delimited text files and stage outputs."""
