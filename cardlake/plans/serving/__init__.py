"""Serving layer: views, card search, card detail and current listings, for single or batch requests."""
