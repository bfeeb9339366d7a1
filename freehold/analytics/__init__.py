"""Market analytics on deals and homes: trends, prices, resales, inventory, agents and amenities."""
