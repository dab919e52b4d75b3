"""Streaming execution: checkpointed queries, replay of recorded feeds, and feed health monitoring."""
