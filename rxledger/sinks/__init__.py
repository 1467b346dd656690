"""Sinks: per-patient JSON files and JSON Lines."""

__all__ = []
