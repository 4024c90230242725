"""Readers and writers: stored tables, delivered CSV lines, exports."""
