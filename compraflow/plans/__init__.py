"""Composite plans: table loads and snapshot publication, and whole dashboard pages."""
