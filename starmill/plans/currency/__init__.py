"""Currency jobs: the currency dimension, the exchange rate fact table and the current quotes table."""

__all__ = []
