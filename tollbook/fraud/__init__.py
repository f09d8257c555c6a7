"""Fraud detection on individual calls and on the call graph."""
