"""Incrementally updated tables, shared by batch and streaming jobs."""
