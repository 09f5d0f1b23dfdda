"""Risk, similarity, forecasting and classification models fitted to warehouse data."""
