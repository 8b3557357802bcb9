"""Deduplicate long substrings using suffix arrays and longest previous factors (LPF)."""
