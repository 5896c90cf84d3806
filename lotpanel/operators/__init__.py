"""DataFrame-in, DataFrame-out operators of the panel analytics."""
