"""Acquisition, spend, gameplay and revenue reports, built on the event and model tables."""
