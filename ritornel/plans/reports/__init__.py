"""Charts, leaderboards, song histories and popularity changes."""
