"""Data quality audits of the raw tables and reports, covering missing, duplicate, late and changed records."""
