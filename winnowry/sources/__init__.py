"""Readers and writers for tables and for text, CSV, JSON, audio and image files."""
