"""Test helpers and pure-Python reference implementations."""
