"""Marketplace listings: from landed JSON to matched listings, snapshots and the card summary."""
