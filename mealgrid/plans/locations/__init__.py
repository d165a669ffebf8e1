"""Geocoding, supplier assignment and delivery network planning."""
