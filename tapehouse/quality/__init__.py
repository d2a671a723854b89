"""Data quality: batch-level quality gates, row-level table constraints, and audits of stored data."""
