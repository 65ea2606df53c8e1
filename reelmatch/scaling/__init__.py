"""Utilities for scaling query plans to very large or skewed inputs."""
