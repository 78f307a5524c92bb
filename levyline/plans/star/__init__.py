"""Jobs that build, merge and serve the star schema and the mart."""
