"""Column-level building blocks: message decoding, JSON encoding and event-time columns."""
