"""DataFrame transformations. Each operator takes DataFrames and returns a DataFrame without writing any tables."""
