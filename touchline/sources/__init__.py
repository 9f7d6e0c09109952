"""Declared schemas and readers for landed inputs."""
