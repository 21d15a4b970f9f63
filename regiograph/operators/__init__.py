"""DataFrame -> DataFrame operators; column names are arguments or documented inputs."""
