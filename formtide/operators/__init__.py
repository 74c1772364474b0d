"""Reusable DataFrame transformations, independent of paths and composable with ``transform``."""
