"""Readers and writers: line tables, text files and saved models."""
