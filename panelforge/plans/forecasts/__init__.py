"""Rolling-window forecasting models and their out-of-sample evaluation."""
