"""Readers and writers: tables, text lines, delimited text, JSON lines and
run folders."""
