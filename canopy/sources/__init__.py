"""Readers for saved listing pages and stored catalog tables."""
