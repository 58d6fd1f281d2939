"""DataFrame transformations that define each table of the star schema."""
