"""Approximate maximum inner product search (MIPS) using cross-polytope LSH."""
