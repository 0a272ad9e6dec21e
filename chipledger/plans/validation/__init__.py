"""Read-only validation checks for incoming and stored rows."""
