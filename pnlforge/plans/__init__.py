"""Models, reports, checks and analytics over the source tables."""
