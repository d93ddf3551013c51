"""The live signal job on Structured Streaming."""
