"""Readers and writers for delivered files, scoring requests, reports and stored tables."""
