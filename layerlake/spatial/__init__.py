"""Spatial joins and overlays, implemented as grid-cell equi-joins and aggregations over edges."""
