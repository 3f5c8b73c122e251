"""Readers and writers: landed tables, the topic, the archive, the store."""
