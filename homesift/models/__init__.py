"""Models trained on the listings: valuation, imputation, segmentation and forecasting."""
