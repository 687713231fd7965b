"""DataFrame-to-DataFrame transformations. They can be chained with ``DataFrame.transform`` and take no file paths."""
