"""Job parameters and the fixed constants of the trip rules."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Event code of the periodic driving packet; the only code trips are built from.
TRIP_EVENT_CODE = "DRIVETIMER"

# JSON keys of the trip signals inside a packet's `data` payload.
SIGNAL_KEYS = {
    "mileage": "V015",  # odometer, km
    "oil": "T055",  # fuel level, litres
    "power": "E010",  # battery energy, kWh
    "urea": "V112",  # urea level, litres
    "speed": "V019",  # speed, km/h
    "lng": "GPS002",  # longitude, kept as text
    "lat": "GPS003",  # latitude, kept as text
}
NUMERIC_SIGNALS = ("mileage", "oil", "power", "urea", "speed")
TEXT_SIGNALS = ("lng", "lat")

FIFTEEN_MINUTES_MS = 900_000
FIVE_MINUTES_MS = 300_000
HOUR_MS = 3_600_000
MAX_VALID_MILEAGE = 1_000_000.0  # odometer readings above this are invalid
MAX_MILEAGE_STEP = 30.0  # odometer steps of this size or more are jumps


@dataclass(frozen=True)
class TripParams:
    """Parameters shared by the trip jobs.

    as_of_ms: run time in epoch ms; packets that arrived later count nowhere
        and idle timers fire up to it. None means the largest arrival time.
    gap_ms: a silence longer than this (strictly) between accepted packets
        starts a new trip.
    idle_ms: the idle timer period.
    chunk_ms: width of the arrival-time slices one vehicle's packets are cut
        into for the parallel scan. It bounds the rows one task handles for a
        vehicle to (send rate x chunk_ms), whatever the vehicle's share of the
        data, and it never changes results.
    consumption: compute fuel, urea and electricity measures.
    packets: how many packets the run reads, if known. Large runs are dealt to
        tasks by this number and not by the session's shuffle partitions, so
        that a task's memory does not grow with them.
    """

    as_of_ms: int | None = None
    gap_ms: int = FIFTEEN_MINUTES_MS
    idle_ms: int = FIFTEEN_MINUTES_MS
    chunk_ms: int = 3_600_000
    consumption: bool = False
    packets: int | None = None

    def with_(self, **kw) -> "TripParams":
        return replace(self, **kw)
