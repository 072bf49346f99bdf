"""Readers and writers: CSV files, topics, zones, catalog tables and search exports."""
