"""Readers and writers: stored tables, dictionary files, pages, reports and layers."""
