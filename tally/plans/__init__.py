"""Whole jobs: each reads a folder of tables and returns (and, where the job
stores tables, writes) its result."""
