"""Readers for source files and tables, and writers for reports."""
