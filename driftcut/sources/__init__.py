"""Readers for input files and tables, and persistent tables for job output."""
