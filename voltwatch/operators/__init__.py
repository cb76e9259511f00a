"""DataFrame -> DataFrame operators that make up the telemetry jobs."""
