"""Structured Streaming jobs that keep the lake current as landed files arrive."""
