"""Recommenders for specific pages and use cases, built on the same feature score."""
