"""The reporting and privacy views."""
