"""Data quality checks that fail invalid loads, and audits that diagnose the cause."""
