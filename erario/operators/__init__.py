"""Reusable DataFrame operators shared by the indicators, audits and models."""
