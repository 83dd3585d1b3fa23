"""Text corpus preparation for language model training. No other package imports this one."""
