"""DataFrame-to-DataFrame operators over the sample view."""
