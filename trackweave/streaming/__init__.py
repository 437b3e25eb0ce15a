"""Structured Streaming: stateful operators, query execution and replay of stored tables."""
