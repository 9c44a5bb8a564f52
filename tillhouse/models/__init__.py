"""Machine learning models for recommendation, segmentation, prediction and forecasting."""
