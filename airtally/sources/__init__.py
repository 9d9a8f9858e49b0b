"""Readers and writers: source files, cleaned lines, flights, the topic, results, keyed tables."""
