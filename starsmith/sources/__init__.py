"""Readers for source extracts, and storage for tables and intermediate results."""
