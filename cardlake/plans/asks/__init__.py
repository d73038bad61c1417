"""Analytics on asking prices and listing supply."""
