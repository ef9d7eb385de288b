"""Column expressions for payload decoding, timestamp parsing and row-level features."""
