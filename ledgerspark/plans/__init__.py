"""Jobs that modify a warehouse. Each is safe to rerun after a failure and logs only successful steps."""
