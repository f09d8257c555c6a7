"""Structured Streaming jobs for billing and traffic monitoring."""
