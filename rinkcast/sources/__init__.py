"""Readers for provider data and storage for results."""
