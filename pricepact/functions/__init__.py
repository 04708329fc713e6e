"""Column expressions for ERP date strings, zero-padded numbers and unit prices."""
