"""DataFrame-to-DataFrame steps; each one stays lazy and runs as part of the caller's plan."""
