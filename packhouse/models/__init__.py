"""Models trained on the gold tables: risk scoring, forecasting, clustering and outlier detection."""
