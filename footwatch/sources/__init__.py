"""Source readers and result writers. Operators access storage only through this package."""
