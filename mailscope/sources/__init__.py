"""Readers and writers for tables, uploaded files, exports and stored tables."""
