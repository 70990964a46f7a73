"""Structured Streaming jobs driven by the delivery log as files arrive."""
