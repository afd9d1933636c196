"""Dataset-specific configuration for taxi trips and app bookings."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from zonecast import schemas
from zonecast.functions.times import Period

WINDOW = timedelta(minutes=15)
"""Window duration used for model training and prediction."""

TRIP_PERIOD = Period(datetime(2024, 1, 1), datetime(2024, 1, 15))
"""Default modelling period for trips, needed because trip files contain out-of-range years."""


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for a gradient-boosted tree ensemble."""

    tree_count: int
    max_depth: int
    learning_rate: float = 0.1


@dataclass(frozen=True)
class Profile:
    """Column names, streaming configuration and model settings for one dataset."""

    name: str
    zone: str
    zone_type: str
    topic: str
    event_fields: schemas.Fields
    event_zone: str
    live_count: str
    live_window: timedelta
    lateness: timedelta
    features: tuple[str, ...]
    trees: TreeParams

    @property
    def named_zones(self) -> bool:
        """Whether zones are free-text names that require dictionary encoding."""
        return self.zone_type == "string"

    @property
    def request_fields(self) -> schemas.Fields:
        """Required fields of a prediction request and their data types."""
        calendar_fields = {"hour": "bigint", "day_of_week": "bigint"}
        return {self.zone: self.zone_type, **calendar_fields, **schemas.RECENT_DEMAND}

    @property
    def answer(self) -> str:
        """Name of the prediction column in a response."""
        return f"predicted_{self.live_count}"


TRIPS = Profile(
    name="trips",
    zone="zone_id",
    zone_type="bigint",
    topic="trip-events",
    event_fields=schemas.TRIP_EVENT,
    event_zone="pickup_zone_id",
    live_count="trip_count",
    live_window=timedelta(minutes=5),
    lateness=timedelta(minutes=10),
    features=(
        "zone_id",
        "hour",
        "day_of_week",
        "is_weekend",
        "lag_1",
        "lag_2",
        "rolling_mean_4",
    ),
    trees=TreeParams(tree_count=80, max_depth=4),
)

BOOKINGS = Profile(
    name="bookings",
    zone="zone_name",
    zone_type="string",
    topic="booking-events",
    event_fields=schemas.BOOKING_EVENT,
    event_zone="pickup_zone",
    live_count="booking_count",
    live_window=timedelta(minutes=15),
    lateness=timedelta(minutes=30),
    features=("zone_id", "hour", "day_of_week", "lag_1", "lag_2", "rolling_mean_4"),
    trees=TreeParams(tree_count=100, max_depth=5),
)

PROFILES = {profile.name: profile for profile in (TRIPS, BOOKINGS)}
