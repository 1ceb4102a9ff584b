"""DataFrame -> DataFrame building blocks, grouped by business area."""
