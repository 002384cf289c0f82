"""DataFrame-to-DataFrame operators of the hotel-stay job, for batch and streaming inputs."""
