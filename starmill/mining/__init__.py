"""Association mining, classification and forecasting on warehouse data."""
