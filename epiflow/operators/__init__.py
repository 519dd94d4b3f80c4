"""DataFrame-to-DataFrame operators; the stateless ones serve batch and stream alike."""
