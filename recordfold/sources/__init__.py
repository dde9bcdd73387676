"""Readers for dump lines, dump folders, JSON array files and canonical tables."""
