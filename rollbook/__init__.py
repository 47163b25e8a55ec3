"""Rollbook: load course attendance snapshots into a layered warehouse and report on them, with Spark."""

__version__ = "0.1.0"
