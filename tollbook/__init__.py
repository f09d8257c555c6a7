"""Telecom pre-billing on Spark: from raw call records to rated billing files."""

from tollbook.settings import Settings

__all__ = ["Settings"]
