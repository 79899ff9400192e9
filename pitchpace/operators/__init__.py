"""DataFrame transformations from tracking rows to speeds, top speeds, runs and player tables."""
