"""plans of lodestar."""
