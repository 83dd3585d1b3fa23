"""Structured Streaming jobs that can be stopped and restarted at any point.

The jobs use no watermark and never drop late rows. State that grows with the data is stored in
tables rather than in the streaming state store.
"""
