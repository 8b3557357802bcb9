"""Toxic span tagging with a conditional random field (CRF), and document scoring from the tags."""
