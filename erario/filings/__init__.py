"""Statements that arrive after the ledger was loaded: first filings, missed years and restatements."""
