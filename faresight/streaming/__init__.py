"""Live jobs on Structured Streaming, and the exact batch replay of their rules."""
