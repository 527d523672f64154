"""Readers for the landed event logs, the catalog feed and the database tables."""
