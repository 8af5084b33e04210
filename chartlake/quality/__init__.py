"""Data quality gates for Silver and Gold, and audits for diagnosing their failures."""
