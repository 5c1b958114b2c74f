"""Modelling jobs built on the activity history: segmentation, sentiment, scoring, forecasting and anomaly detection."""
