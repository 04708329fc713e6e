"""Nightly jobs that transform the ERP extracts into the tables used for quoting."""
