"""Reading the tracking source and dimensions; writing the event log and serving tables."""
