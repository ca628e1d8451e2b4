"""Readers for the raw inputs and CSV export."""
