"""Readers and writers for tables, file trees, archives, workbooks, exports and persisted state."""
