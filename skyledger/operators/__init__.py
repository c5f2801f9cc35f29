"""Reusable DataFrame operators: lookups, incremental loading, audits and reports."""
