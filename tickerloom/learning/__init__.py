"""Machine learning models trained on warehouse data: scoring, forecasting, clustering and anomaly detection."""
