"""Structured Streaming jobs: the watermarked rollup, raw landing and streaming decoding."""
