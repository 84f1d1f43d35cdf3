"""DataFrame operators of word discovery, each DataFrame in, DataFrame out."""
