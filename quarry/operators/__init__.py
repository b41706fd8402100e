"""Reusable relational steps that work on any table with the named columns."""
