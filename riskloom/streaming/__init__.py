"""Structured Streaming jobs that update features, checks and decisions as files arrive."""
