"""Data sources and sinks: stores, the landed feed and shared storage."""
