"""functions of lodestar."""
