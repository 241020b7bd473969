"""Models trained on the star schema: predictions, forecasts, recommendations and segments."""
