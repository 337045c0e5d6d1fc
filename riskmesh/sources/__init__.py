"""Readers for raw tables and landed files, and writers for any Hadoop-compatible file system."""
