"""DataFrame-to-DataFrame building blocks of the moderation jobs."""
