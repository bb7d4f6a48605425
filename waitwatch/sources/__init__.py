"""Readers and writers for input datasets, stored tables, the web service, databases and exports."""
