"""Preprocessing, training, tuning, scoring and registration of churn models on MLlib."""
