"""Readers and writers for input tables, directory trees, CSV exports, message topics and job output tables."""
