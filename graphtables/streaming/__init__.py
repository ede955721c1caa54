"""Structured Streaming jobs over the follow/unfollow feed."""
