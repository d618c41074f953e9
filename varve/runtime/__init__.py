"""What every job needs from its cluster: a session, shared paths, scratch space and help inside tasks."""
