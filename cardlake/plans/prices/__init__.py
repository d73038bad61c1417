"""Catalogue price analytics.

Each query first reduces the quotes to one price per variant (or card) and date. A window partitioned
by variant therefore holds at most one row per day, regardless of how often the variant was quoted.
"""
