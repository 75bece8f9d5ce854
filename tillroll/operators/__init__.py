"""DataFrame-to-DataFrame transformations. They do not take paths or manage tables."""
