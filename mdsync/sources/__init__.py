"""Readers for landed feeds and stored tables, all with declared schemas."""
