"""DataFrame-in, DataFrame-out building blocks: spatial joins, overlays, clustering and hulls."""
