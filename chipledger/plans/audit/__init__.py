"""Jobs that apply tagging calls, record their attempts in the audit log, and analyze the log."""
