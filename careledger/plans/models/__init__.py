"""Predictive models trained on warehouse data."""
