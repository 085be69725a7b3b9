"""Create a catalog store and seed its services and measures."""
