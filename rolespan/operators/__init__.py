"""DataFrame-to-DataFrame operators shared by the roster jobs."""
