"""Airline on-time performance analytics with PySpark batch and streaming jobs."""
