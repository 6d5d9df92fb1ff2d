"""Readers and writers: declared-schema tables, semi-structured values,
stored tables, the model file and timing-log text."""
