"""Readers and writers for typed tables, text exports, workbooks and keyed upserts."""
