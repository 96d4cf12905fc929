"""Data sources and sinks: landed feeds and warehouse tables."""
