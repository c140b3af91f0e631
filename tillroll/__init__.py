"""Spark jobs and reports for the weekly point-of-sale lines that retail chains submit."""

__version__ = "0.1.0"
