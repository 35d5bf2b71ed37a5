"""Readers and writers: standard tables, CSV exports, merge tables and text reports."""
