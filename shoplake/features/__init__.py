"""Feature views: history, point-in-time retrieval, online serving and vector search."""
