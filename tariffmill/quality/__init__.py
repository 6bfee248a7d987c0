"""Data quality checks on deliveries, rule sheets and stored facts, used to validate a load."""
