"""Reports. Each takes a ``Star``, so it can run on a warehouse or directly on the sources."""
