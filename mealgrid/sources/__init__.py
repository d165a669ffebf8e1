"""Raw table readers and utilities for managing output and scratch folders."""
