"""Reports kept current over arriving data with Structured Streaming."""
