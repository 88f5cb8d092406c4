"""Jobs that compose operators: the daily run, replays and backfills, and per-query entry points."""
