"""Feed timing defaults and sliding-window definitions shared by all jobs."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import timedelta

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Feed defaults: window labels, slide duration, tick timestamp resolution, and allowed
# lateness for the statistics and scoring jobs.
WINDOW_LABELS = ("30s", "1m", "5m", "15m", "30m", "1h")
SLIDE_DURATION = 10 * SECOND
TICK_INTERVAL = 100 * MILLISECOND
STATS_LATENESS = 10 * SECOND
JOIN_LATENESS = SECOND

_UNITS = {"ms": MILLISECOND, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def parse_duration(text: str) -> timedelta:
    """Parse a duration in window label format, such as ``100ms``, ``30s``, ``5m``, ``1h`` or ``1d``."""
    match = re.fullmatch(r"([0-9]+)(ms|s|m|h|d)", text)
    if match is None:
        raise ValueError(f"not a duration such as 100ms, 30s, 5m, 1h or 1d: {text!r}")
    return int(match[1]) * _UNITS[match[2]]


def format_duration(duration: timedelta) -> str:
    """Format a whole-millisecond duration as the shortest equivalent string :func:`parse_duration` accepts."""
    return next(
        f"{duration // unit_duration}{unit}"
        for unit, unit_duration in reversed(_UNITS.items())
        if not duration % unit_duration
    )


@dataclass(frozen=True)
class Windows:
    """Epoch-aligned sliding windows ``[start, start + duration)`` that start every ``slide``.

    Each label specifies a window duration. A *pane* is the interval between consecutive window starts, and
    every duration must be a whole number of panes. Labels are sorted by ascending duration.
    """

    labels: tuple[str, ...] = WINDOW_LABELS
    slide: timedelta = SLIDE_DURATION

    def __post_init__(self) -> None:
        if self.slide < MILLISECOND or self.slide % MILLISECOND:
            raise ValueError(
                f"the slide must be a positive number of milliseconds, not {self.slide}"
            )
        if not self.labels or len(set(self.labels)) < len(self.labels):
            raise ValueError(
                f"window labels must be given, each one once: {self.labels}"
            )
        for label in self.labels:
            duration = parse_duration(label)
            if not duration or duration % self.slide:
                raise ValueError(
                    f"window {label} is not a positive multiple of the slide {self.slide}"
                )
        object.__setattr__(
            self, "labels", tuple(sorted(self.labels, key=parse_duration))
        )

    @property
    def spans(self) -> dict[str, int]:
        """The number of panes in each window, keyed by label."""
        return {label: parse_duration(label) // self.slide for label in self.labels}

    @property
    def ahead(self) -> dict[str, range]:
        """Pane offsets of each forward-looking window starting at pane 0, keyed by label."""
        return {label: range(span) for label, span in self.spans.items()}

    @property
    def behind(self) -> dict[str, range]:
        """Pane offsets of each trailing window ending at pane 0 (exclusive), keyed by label."""
        return {label: range(-span, 0) for label, span in self.spans.items()}

    @property
    def longest(self) -> timedelta:
        """The duration of the longest window."""
        return parse_duration(self.labels[-1])


STANDARD_WINDOWS = Windows()
