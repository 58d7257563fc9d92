"""Reusable DataFrame transformations that are independent of the travel domain."""
