"""Readers and writers: catalogue tables, TSV dumps, grouped lists, vote logs."""
