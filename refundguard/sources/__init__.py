"""Readers and writers: typed tables, raw CSV exports, CSV result folders."""
