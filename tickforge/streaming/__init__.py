"""Incremental and streaming maintenance of the engine's current-state tables."""
