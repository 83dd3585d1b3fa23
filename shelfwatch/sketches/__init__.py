"""Approximate queries with known error bounds, backed by compact data sketches."""
