"""Models trained on silver-layer history: expected fares, fare changes, forecasts and markets."""
