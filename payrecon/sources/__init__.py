"""Readers and writers: typed tables, catalog CSV files, workbooks, sinks."""
