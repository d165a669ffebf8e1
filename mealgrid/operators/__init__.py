"""Reusable DataFrame-to-DataFrame operators that do not depend on the raw tables."""
