"""Readers for stored tables and trade topics."""
