"""Approximate aggregations that shuffle mergeable, bounded-size sketches instead of rows."""
