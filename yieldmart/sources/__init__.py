"""Readers for stored tables and parsers for the raw JSON and CSV they contain."""
