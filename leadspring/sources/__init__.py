"""Data sources and sinks: warehouse tables, persisted state and receivers."""
