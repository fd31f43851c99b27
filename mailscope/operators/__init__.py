"""DataFrame transformations and reports over emails and scoring requests."""
