"""Benchmark decontamination: fuzzy matching of evaluation benchmark passages in documents."""
