"""Reusable DataFrame operators with no built-in Spark equivalent."""
