"""Jobs that modify a warehouse. Each is safe to rerun after an interruption at any point."""
