"""streaming of lodestar."""
