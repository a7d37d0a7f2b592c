"""Readers and writers: input tables, native files, job outputs and scratch space."""
