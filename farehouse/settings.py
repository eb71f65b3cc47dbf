"""Configuration for a warehouse build."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from datetime import date

SECRET_ENV_VAR = "FAREHOUSE_SECRET"

LOCAL_ZONE = "-06:00"
DOUBLE_READ_SECONDS = 60
TRANSFER_MINUTES = 60
PEAK_FACTOR = 1.5
# Normalized names of the rail case study zones.
CASE_ZONES = ("zona 12", "zona 8", "zona 1", "zona 6", "zona 17")
# City bus result codes that indicate a declined payment.
DECLINED_CODES = ("7", "9")


@dataclass(frozen=True)
class Settings:
    """All settings that affect a build's output.

    Attributes:
        secret: pseudonymization key. Read from the environment unless given; never printed.
        shared_identity: treat matching card numbers across operators as one person.
        local_zone: the network's time zone, as an offset or a region name.
        double_read_seconds: a second read of a card at a station within this window is flagged.
        transfer_minutes: boarding another operator within this window counts as a transfer.
        peak_factor: peak-hour threshold, as a multiple of the mean hourly volume.
        cutoff: last date included in the rider features; defaults to the last date with data.
        case_zones: zone keys of the rail case study.
        declined_codes: bus result codes to reject; none by default.
    """

    secret: str | None = field(
        default_factory=lambda: os.environ.get(SECRET_ENV_VAR), repr=False
    )
    shared_identity: bool = True
    local_zone: str = LOCAL_ZONE
    double_read_seconds: int = DOUBLE_READ_SECONDS
    transfer_minutes: int = TRANSFER_MINUTES
    peak_factor: float = PEAK_FACTOR
    cutoff: date | None = None
    case_zones: tuple[str, ...] = CASE_ZONES
    declined_codes: tuple[str, ...] = ()
