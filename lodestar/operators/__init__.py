"""operators of lodestar."""
