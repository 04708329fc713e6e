"""Quote request processing: find eligible agreements for the requested customers and materials."""
