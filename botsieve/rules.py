"""Detection rules that define when an IP is flagged as a bot and for how long."""

from dataclasses import dataclass
from enum import StrEnum


class Expiry(StrEnum):
    """Eviction policy for expired registry entries."""

    SWEEP = "sweep"
    """Evict in the next batch, regardless of which IPs it contains."""

    ON_RETURN = "on-return"
    """Evict lazily, only when the same IP appears in a later batch."""


@dataclass(frozen=True)
class Rule:
    """A bot detection rule based on request counts.

    Attributes:
        window_seconds: Length of the epoch-aligned event-time windows used to count requests.
        threshold: Request count per IP and window at which the IP is flagged as a bot.
        strict: Whether the threshold must be exceeded rather than reached.
        lateness_seconds: Allowed lateness after a window ends; ``None`` means unlimited.
        ttl_seconds: How long an IP stays in the registry after a detection.
        expiry: Eviction policy for entries older than the TTL.
        batch_seconds: Length of the arrival-time intervals that group events into batches.
    """

    window_seconds: int = 10
    threshold: int = 20
    strict: bool = False
    lateness_seconds: int | None = 20
    ttl_seconds: int = 600
    expiry: Expiry = Expiry.SWEEP
    batch_seconds: int = 5

    def __post_init__(self) -> None:
        for name in ("window_seconds", "threshold", "ttl_seconds", "batch_seconds"):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, got {getattr(self, name)}"
                )
        if self.lateness_seconds is not None and self.lateness_seconds < 0:
            raise ValueError(
                f"lateness_seconds must not be negative, got {self.lateness_seconds}"
            )
        if self.expiry not in list(Expiry):
            raise ValueError(
                f"expiry must be one of {', '.join(Expiry)}, got {self.expiry!r}"
            )

    @property
    def least_offence(self) -> int:
        """The minimum request count per window that violates the rule."""
        return self.threshold + 1 if self.strict else self.threshold


WINDOWED = Rule()
"""Flags at 20 requests, drops late events and evicts all expired entries in every batch."""

RUNNING = Rule(strict=True, lateness_seconds=None, expiry=Expiry.ON_RETURN)
"""Flags above 20 requests, allows unlimited lateness and evicts an expired IP when it reappears."""

PRESETS = {"windowed": WINDOWED, "running": RUNNING}
