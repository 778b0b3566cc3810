"""Typed readers and writers of the input tables and the job outputs."""
