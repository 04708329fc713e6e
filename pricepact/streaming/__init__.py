"""Structured Streaming jobs over the invoice delta load and the quote requests."""
