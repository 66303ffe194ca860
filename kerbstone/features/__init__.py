"""Feature store: feature view builds, point-in-time retrieval, online serving and scoring."""
