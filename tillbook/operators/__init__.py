"""DataFrame transformations that make up the posting pipeline."""
