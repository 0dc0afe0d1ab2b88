"""Models trained on the posts and their stored labels."""
