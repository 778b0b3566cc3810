"""Incremental refresh jobs on Structured Streaming."""
