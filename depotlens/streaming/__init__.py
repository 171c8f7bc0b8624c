"""Structured Streaming jobs: keeping mirrors current and auditing uploads as they arrive."""
