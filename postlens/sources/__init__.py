"""Readers for input tables and folders, and the stores that jobs write to."""
