"""Analytical queries over raw reports and the star schema, written as DataFrame transformations."""
