"""Readers for the floor tables and the landed CSV rows."""
