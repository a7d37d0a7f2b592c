"""Manually maintained lists of long-term patients."""
