"""DataFrame transformations. Row-wise transformations also support streaming DataFrames."""
