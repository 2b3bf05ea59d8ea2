"""End-to-end batch jobs. Each publishes all of its tables atomically."""
