"""DataFrame transformations for the medallion layers, and the batch jobs and reports built on them."""
