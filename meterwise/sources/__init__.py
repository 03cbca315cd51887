"""Readers: the fact store as billing sees it, and landed source files."""
