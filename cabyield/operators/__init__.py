"""Reusable DataFrame transformations that do not read or write warehouse tables."""
