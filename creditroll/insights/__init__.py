"""Exact reports for editors and analysts, in addition to the two published reports."""
