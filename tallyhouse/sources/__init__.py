"""Data sources and sinks: feeds, landing files, streams and stored tables."""
