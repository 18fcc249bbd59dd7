"""Batch jobs that transform downloaded archives into published reports."""
