"""Traffic over time: per-minute counts and the dashboard time series derived from them."""
