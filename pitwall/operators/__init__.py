"""DataFrame-to-DataFrame operators; the caller owns the session and the inputs."""
