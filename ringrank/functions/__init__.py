"""Helpers for the score formula, metric bands, phone validation and wall-clock arithmetic."""
