"""DataFrame transformations that can be chained with ``DataFrame.transform`` and do no file I/O."""
