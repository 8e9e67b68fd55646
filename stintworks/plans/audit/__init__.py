"""Audit stores for incomplete sessions, broken foreign keys, duplicates and unparseable values."""
