"""Model serving: request validation, scoring and service monitoring."""
