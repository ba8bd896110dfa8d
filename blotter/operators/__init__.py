"""DataFrame transformations and models that are independent of the input tables."""
