"""Models trained on the asset tables: territories, condition risk and asset value."""
