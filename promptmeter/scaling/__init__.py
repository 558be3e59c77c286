"""Skew-resistant joins, running totals, rankings and graph algorithms."""
