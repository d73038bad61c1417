"""Page- and document-level filters based on URL, quality, licence and benchmark overlap."""
