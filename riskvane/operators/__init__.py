"""DataFrame transformations. They take time as an explicit argument and write only to scratch tables."""
