"""Monthly time series of retail orders: segment profit consistency and sales forecasting."""
