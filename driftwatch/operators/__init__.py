"""DataFrame-in, DataFrame-out building blocks of the feed and its marts."""
