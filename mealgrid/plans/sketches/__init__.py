"""Approximate aggregations using bounded-size sketches, which shuffle a few kilobytes per task instead of the log."""
