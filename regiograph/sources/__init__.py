"""Readers and writers for dropped files and external databases."""
