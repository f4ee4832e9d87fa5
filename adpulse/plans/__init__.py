"""Multi-step plans: the serving store, checkpointed refreshes, replays and backfills."""
