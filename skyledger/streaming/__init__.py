"""Structured Streaming jobs over the leg table read in order of entry."""
