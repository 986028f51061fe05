"""Jobs that transform raw app and web events into event, install and registration tables."""
