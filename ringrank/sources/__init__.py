"""Readers for the dialer's tables and writers for job results."""
