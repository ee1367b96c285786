"""Landed files: reading every layout as text, and merging later deliveries."""
