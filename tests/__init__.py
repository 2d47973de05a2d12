"""Tests for the carrel package."""
