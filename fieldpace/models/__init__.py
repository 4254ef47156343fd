"""Models trained on the published table: forecasting, seasonal curves and anomaly detection."""
