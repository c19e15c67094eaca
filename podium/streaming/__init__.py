"""Message decoding and Structured Streaming jobs over the result and athlete topics."""
