"""Scheduled jobs that orchestrate the other packages."""
