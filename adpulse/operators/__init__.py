"""DataFrame-to-DataFrame operators with no I/O."""
