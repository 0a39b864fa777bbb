"""Credit-risk features derived from applications and history tables."""
