"""Planning over the catalog: selection of collections and pre-flight checks."""
