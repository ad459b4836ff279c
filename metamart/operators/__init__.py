"""DataFrame transformations from documents to marts, and from marts to serving rows."""
