"""Readers and writers: declared-schema table loads, raw-line parsers, sinks."""
