"""Readers and writers for any file system supported by Spark."""
