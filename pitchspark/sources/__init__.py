"""Readers of the delivered tables and the canonical tables built from them."""
