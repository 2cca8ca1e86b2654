"""Validation and challenger models for the hand-tuned score, fitted to the call history."""
