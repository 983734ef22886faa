"""Readers: landed tables, the landing listing, delivered files and archives."""
