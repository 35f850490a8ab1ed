"""Validation rules and data quality thresholds."""

from dataclasses import dataclass

# Highest zone id any rule set may allow. Bounds the size of tables with a row per zone or route.
MAX_ZONE_ID = 1_000


@dataclass(frozen=True)
class TripRules:
    """Inclusive ranges that a trip's values must fall within for it to be staged."""

    passengers: tuple[int, int] = (1, 6)
    minutes: tuple[int, int] = (1, 120)
    zones: tuple[int, int] = (1, 265)

    def __post_init__(self):
        if not 1 <= self.zones[0] <= self.zones[1] <= MAX_ZONE_ID:
            raise ValueError(
                f"zones must be a range within 1 to {MAX_ZONE_ID}, got {self.zones}"
            )


@dataclass(frozen=True)
class RawLimits:
    """File-level thresholds for a monthly raw file. A metric exactly at its threshold passes."""

    min_rows: int = 10_000
    max_negative_duration_share: float = 0.01
    max_column_null_share: float = 0.05
    max_total_null_share: float = 0.05


TRIP_RULES = TripRules()
RAW_LIMITS = RawLimits()

# A monthly fact partition with fewer rows than this suggests a silent load failure.
MIN_FACT_ROWS = 100_000


@dataclass(frozen=True)
class LoadPolicy:
    """Quality requirements that a load applies to each raw file, trip and fact partition."""

    limits: RawLimits = RAW_LIMITS
    rules: TripRules = TRIP_RULES
    min_fact_rows: int = MIN_FACT_ROWS


LOAD_POLICY = LoadPolicy()
