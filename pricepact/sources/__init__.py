"""Readers for extracts and uploads, and writers for tables and reports."""
