"""Table sources and file sinks."""
