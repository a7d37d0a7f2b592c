"""Exact and approximate dispensing volume reports."""
