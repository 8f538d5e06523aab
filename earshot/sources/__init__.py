"""Readers and writers: history rows and CSV files, the message topic, report folders."""
