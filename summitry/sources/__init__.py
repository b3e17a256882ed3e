"""Readers for the catalogue tables, GML extract members and zip archives."""
