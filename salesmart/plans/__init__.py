"""Logical plans of the star and its reports."""
