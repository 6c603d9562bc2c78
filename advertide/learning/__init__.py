"""Models trained on posts: classification, calibration, forecasting, clustering and similarity."""
