"""Readers and writers for the tables, files and models shared between jobs."""
