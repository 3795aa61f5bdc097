"""Readers for input tables and sinks for job output."""
