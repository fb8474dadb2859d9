"""Running streams, idempotent sinks, listener capture and streaming jobs."""
