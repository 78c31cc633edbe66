"""Lazy DataFrame transformations that build the catalog's core tables and reports."""
