"""Structured Streaming jobs whose final results match their batch counterparts."""
