"""Standard reports and lookups."""
