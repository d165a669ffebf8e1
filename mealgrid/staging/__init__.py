"""Staging transformations that clean the raw tables. Each business rule is defined once and shared by the jobs."""
