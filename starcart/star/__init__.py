"""Transformations that build the star schema from order documents, users and products."""
