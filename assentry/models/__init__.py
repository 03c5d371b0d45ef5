"""Models trained on event data: forecasting, propensity, segmentation and anomaly detection."""
