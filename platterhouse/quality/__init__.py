"""Data quality checks, the declared check suite, and audits of rows excluded from staging and the report."""
