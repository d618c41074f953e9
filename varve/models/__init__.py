"""Models trained on the stored posts and their observations."""
