"""Models trained on traffic: fraud scoring, segmentation, forecasting and anomaly detection."""
