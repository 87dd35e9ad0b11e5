"""Structured Streaming jobs: bars, the symbol dimension and indicators kept
current as deliveries land."""
