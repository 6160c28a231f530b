"""Declared schemas, feed readers and table writers."""
