"""Business constants and warehouse settings."""

from dataclasses import dataclass
from datetime import date

# Purchase funnel stages, in order. Any other event type is invalid.
EVENT_TYPES = ("view", "cart", "purchase")

# Placeholder for a missing brand or category.
UNKNOWN = "Unknown"

# Users with more valid events than this are treated as bots.
MAX_EVENTS_PER_USER = 1000

# Random seed for all sampling and model training.
SEED = 42


@dataclass(frozen=True)
class Settings:
    """Configuration for a warehouse build.

    Attributes:
        first_day: First day of the date dimension.
        last_day: Last day of the date dimension, and the reference date for recency.
        max_events: Number of valid events above which a user is treated as a bot.
    """

    first_day: date
    last_day: date
    max_events: int = MAX_EVENTS_PER_USER

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"last_day {self.last_day} is before first_day {self.first_day}"
            )
        if self.max_events < 1:
            raise ValueError("max_events must be positive")
