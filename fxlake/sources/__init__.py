"""Readers of landed inputs and writers of lake tables."""
