"""Structured Streaming jobs: sales totals, changelog state, topic landing and CSV file pickup."""
