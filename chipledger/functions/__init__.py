"""Column expressions for the registry's text and date semantics, using Spark built-ins."""
