"""Whole jobs: each takes the session and the folder of input tables."""
