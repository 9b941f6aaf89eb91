"""Models trained on logs: prediction, forecasting, clustering and template mining."""
