"""Incremental jobs on Structured Streaming: the tables are read as streams of
new files, and every job keeps its progress in a checkpoint so that a restart
neither loses nor repeats input."""
