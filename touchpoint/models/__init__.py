"""The eight model tables shared by all games, with their loading and publishing logic."""
