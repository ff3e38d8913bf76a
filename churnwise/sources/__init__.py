"""Readers for the raw landing tables and writers for the layer tables."""
