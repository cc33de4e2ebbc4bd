"""DataFrame transformations. Their only I/O is reading and writing scratch tables."""
