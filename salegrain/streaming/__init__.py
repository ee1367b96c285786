"""Marts maintained continuously from a stream of landed files."""
