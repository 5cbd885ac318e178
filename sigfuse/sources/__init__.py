"""Readers for recorded broker topics and run snapshots."""
