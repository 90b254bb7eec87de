"""Data sources and storage: landing files, extracts and warehouse tables."""
