"""DataFrame -> DataFrame operators; each works on batch frames, and the
stateless ones unchanged on streaming frames."""
