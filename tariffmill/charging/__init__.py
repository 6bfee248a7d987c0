"""Charge calculation: apply each record's tariff, then the year's cap and floor."""
