"""Jobs that read and update a catalog: individual stages and the pipelines that chain them."""
