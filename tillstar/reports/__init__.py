"""Dashboard tables and related analyses. Each report takes a star schema, optionally filtered."""
