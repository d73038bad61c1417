"""Title matching analytics: reprocessing rejected titles and grouping related listings or cards."""
