"""Bot detection for ad click streams, as Spark batch and streaming jobs."""

from botsieve.rules import RUNNING, WINDOWED, Expiry, Rule

__all__ = ["RUNNING", "WINDOWED", "Expiry", "Rule"]
