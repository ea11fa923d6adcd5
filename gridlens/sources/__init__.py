"""Table sources and sinks: reading, conforming, ingesting and writing tables."""
