"""Readers for input tables, directory listing pages, ZIP archives and loosely formatted CSV."""
