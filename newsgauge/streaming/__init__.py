"""Streaming relevance, checkpointed sinks, the store change feed, live polls."""
