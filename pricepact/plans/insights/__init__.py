"""Analyses of agreements, hierarchies and invoices, and audits of the source data."""
