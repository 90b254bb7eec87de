"""Jobs that orchestrate operators and write their results to a warehouse."""
