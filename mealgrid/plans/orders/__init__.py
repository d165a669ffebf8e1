"""Customer spending analysis."""
