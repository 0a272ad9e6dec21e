"""Lightweight statistical models for planning. All of them are deterministic."""
