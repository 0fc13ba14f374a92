"""DataFrame operators of the brand preference job."""
