"""Reusable DataFrame transformations that stay parallel under key skew."""
