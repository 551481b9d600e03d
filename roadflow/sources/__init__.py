"""Readers and writers: the project tables, raw feed lines, listing pages and text files."""
