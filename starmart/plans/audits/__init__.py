"""Audits that identify and explain discrepancies between the warehouse and its sources."""
