"""Road network analyses. Segments are connected where their endpoints match exactly."""
