"""Readers of release packages and release feeds, each with its quarantine."""
