"""DataFrame-to-DataFrame transformations. None of them reads input or writes output."""
