"""Business jobs implemented as DataFrame transformations."""
