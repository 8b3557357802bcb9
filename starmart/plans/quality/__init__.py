"""Constraint validation for raw records and stored tables, and record ingestion."""
