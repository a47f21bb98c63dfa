"""Models trained on sales data: categories, returns, clustering, forecasts and recommendations."""
