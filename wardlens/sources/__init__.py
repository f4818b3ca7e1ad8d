"""Readers and writers for source files, stored tables and dashboard reports."""
