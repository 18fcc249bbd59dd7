"""Data quality checks for corrupt, missing or inconsistent data in the downloads, extracts and ledger."""
