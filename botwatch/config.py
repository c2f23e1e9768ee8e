"""Detector parameters, validated once and passed around as a frozen value."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DetectorConfig:
    """Parameters of both bot rules, the late-data bound and the cache lifetime.

    window_seconds / slide_seconds: sliding event-time windows ``[s, s + window)``.
    min_clicks: a window (or a run of clicks) with at least this many clicks of
        one address is bot traffic; ``21`` gives the "more than 20" reading.
    lateness: watermark delay of the streaming detector.
    ttl_minutes: how long a bot address stays in the cache.
    max_span_seconds / block_seconds: the burst-session rule; a click is burst
        activity when it and the ``min_clicks - 1`` clicks before it span at most
        ``max_span_seconds``; clicks stay labelled ``block_seconds`` after the
        session's last burst click.
    bucket_seconds: time slice used to spread one address's per-second series
        over many tasks in the window detector.
    """

    window_seconds: int = 10
    slide_seconds: int = 1
    min_clicks: int = 20
    lateness: str = "10 minutes"
    ttl_minutes: int = 10
    max_span_seconds: int = 10
    block_seconds: int = 5
    bucket_seconds: int = 3600

    def __post_init__(self) -> None:
        if self.window_seconds < 1 or self.slide_seconds < 1:
            raise ValueError("window_seconds and slide_seconds must be positive")
        if self.slide_seconds > self.window_seconds:
            raise ValueError("slide_seconds must not exceed window_seconds")
        if self.min_clicks < 1:
            raise ValueError("min_clicks must be positive")
        if self.ttl_minutes < 0 or self.max_span_seconds < 0 or self.block_seconds < 0:
            raise ValueError("ttl_minutes, max_span_seconds and block_seconds must be >= 0")
        if self.bucket_seconds < 2 * self.window_seconds:
            raise ValueError("bucket_seconds must be at least twice window_seconds")

    @property
    def ttl_seconds(self) -> int:
        return 60 * self.ttl_minutes


DEFAULT = DetectorConfig()
