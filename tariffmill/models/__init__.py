"""Models for tariff setting and imputation. Each is fitted on the full dataset using a few aggregations."""
