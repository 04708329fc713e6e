"""Models that estimate costs, prices, material groups and customer segments."""
