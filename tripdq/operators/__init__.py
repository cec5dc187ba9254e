"""Cleaning, quality suites, metrics, metric history and anomaly detection."""
