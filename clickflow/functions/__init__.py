"""Column-level building blocks: time arithmetic, JSON codec, request contract."""
