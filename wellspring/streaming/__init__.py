"""Structured Streaming jobs over a landing folder that receives whole export files."""
