"""Readers and writers at the edges of the pipeline: tables, log files, topics."""
