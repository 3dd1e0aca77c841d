"""Readers and writers for raw files, stage tables, uploads, exports and run reports."""
