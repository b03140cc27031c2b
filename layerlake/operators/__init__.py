"""DataFrame operators on layer histories, the asset register and graphs."""
