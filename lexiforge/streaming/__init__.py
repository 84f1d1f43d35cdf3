"""Structured Streaming jobs over arriving ad fetches."""
