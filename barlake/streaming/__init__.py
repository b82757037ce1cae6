"""Structured Streaming pieces: tick decoders, live-bar upserts, notice routing and positions."""
