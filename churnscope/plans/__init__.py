"""Composed jobs, stored-table layouts and the daily end-to-end run."""
