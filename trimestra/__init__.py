"""Trimestra: Spark jobs for the quarterly expense filings of health-plan companies."""

__version__ = "0.1.0"
