"""The weekly catalogue pipeline, from landed JSON to dimensions, price history and leaderboard."""
