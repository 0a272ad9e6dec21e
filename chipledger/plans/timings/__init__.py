"""Summaries of report run times."""
