"""DataFrame-to-DataFrame operators over clean matches, balls and features."""
