"""Readers for archives and downloads, and crash-safe table writers."""
