"""Facility history, geospatial analysis and peer comparison."""
