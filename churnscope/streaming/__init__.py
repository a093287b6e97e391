"""Structured Streaming jobs over the usage stream and the customer change feed."""
