"""Readers for raw tables and for files in the landing directory."""
