"""Detect license statements in documents."""
