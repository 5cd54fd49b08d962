"""Sales, product and customer reports over the star schema, and dashboard datasets."""
