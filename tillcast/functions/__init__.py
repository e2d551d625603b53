"""Helpers that build Spark `Column` expressions without triggering any action."""
