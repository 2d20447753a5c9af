"""DataFrame-to-DataFrame operators: pure transformations with no I/O."""
