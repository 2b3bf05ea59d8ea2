"""Build and validate the star schema, and evaluate measures over it."""
