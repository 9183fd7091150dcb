"""Composed jobs: the daily sync, reports, audits, change feeds and maintenance."""
