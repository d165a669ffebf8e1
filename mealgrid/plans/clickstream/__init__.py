"""Clickstream analytics on website activity."""
