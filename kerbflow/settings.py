"""Deployment configuration: city, reference time, thresholds and catalog names."""

from dataclasses import dataclass, fields
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


@dataclass(frozen=True)
class City:
    """Time zone and geography of the city the fleet serves."""

    time_zone: str = "America/New_York"
    boroughs: tuple[str, ...] = (
        "Aldermoor",
        "Brackwell",
        "Quillhaven",
        "Norhollow",
        "Selkmere",
        "Farwick",
    )
    core_borough: str = "Aldermoor"
    airports: tuple[str, ...] = (
        "Kestrow Airport",
        "Lowmarsh Airport",
        "Farwick Airport",
    )


@dataclass(frozen=True)
class Namespaces:
    """Catalog database name for each lakehouse layer."""

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    live: str = "live"
    quarantine: str = "quarantine"
    serving: str = "serving"

    @classmethod
    def prefixed(cls, prefix: str) -> "Namespaces":
        """Build prefixed names like ``dev_bronze`` so multiple lakehouses can share a catalog."""
        return cls(**{layer.name: f"{prefix}_{layer.name}" for layer in fields(cls)})


@dataclass(frozen=True)
class Settings:
    """Business parameters shared by all jobs.

    ``as_of`` pins the current time to a naive datetime in the city's time zone, making runs
    reproducible. If it is unset, jobs use the system clock.
    """

    as_of: datetime | None = None
    city: City = City()
    history_start: date = date(2020, 1, 1)
    min_trip_minutes: float = 1
    max_trip_minutes: float = 240
    before_game: timedelta = 4 * HOUR
    after_game: timedelta = 4 * HOUR
    live_window: timedelta = timedelta(minutes=15)
    live_horizon: timedelta = DAY
    allowed_lateness: timedelta = timedelta(minutes=10)

    def __post_init__(self) -> None:
        if self.as_of is not None and self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of is a time on the city's wall clock and takes no time zone"
            )
        window = self.live_window
        if window <= timedelta(0) or window.microseconds or HOUR % window:
            raise ValueError(
                "live_window must divide the baseline's hour into whole seconds"
            )

    def now(self) -> datetime:
        """Return ``as_of`` if set, otherwise the city's current local time as a naive datetime."""
        return self.as_of or datetime.now(ZoneInfo(self.city.time_zone)).replace(
            tzinfo=None
        )

    def history_end(self) -> date:
        """Return the first day of next month. Pickups on or after it indicate a clock error."""
        return (self.now().date().replace(day=1) + 31 * DAY).replace(day=1)

    def window_start(self, timestamp: datetime) -> datetime:
        """Return the start of the live window containing ``timestamp``."""
        return timestamp - (timestamp - datetime.min) % self.live_window

    def last_complete_window(self) -> datetime:
        """Return the start of the latest completed live window."""
        return self.window_start(self.now()) - self.live_window
