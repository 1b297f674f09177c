"""Planning parameters and their defaults.

Every operator takes these as keyword arguments; the values below are the
defaults of the planning rules (stop limit, spread factor, driving rules and
report thresholds).
"""

from __future__ import annotations

from dataclasses import dataclass

# Orders one vehicle may stop for on a trip.
STOP_LIMIT = 20

# Weight of the order spread around a zone centre in the trip-length estimate.
SPREAD_FACTOR = 0.8

# Earth radius in km: legs and routing use 6371, trip costing uses the mean
# radius 6371.009 of the geodesic libraries the costing rule was written for.
LEG_RADIUS_KM = 6371.0
COST_RADIUS_KM = 6371.009

# Driver clock, in minutes: service time at each stop, the driving time
# allowed before a compulsory rest, and the length of that rest.
SERVICE_MIN = 10.0
DRIVING_LIMIT_MIN = 480.0
REST_MIN = 720.0

# Vehicles leave at this hour of the departure day; the departure's own
# time of day is ignored.
DEPARTURE_HOUR = 8

# Zone counts tried by the fleet-sizing sweep, starting at the lower bound.
SWEEP_WIDTH = 15

# Report thresholds in euros: a fleet is "wasteful" when it costs more than
# this much over the recommended one; a plan is "high" efficiency below the
# second value.
SAVING_THRESHOLD_EUR = 50.0
EFFICIENCY_THRESHOLD_EUR = 2500.0

# Vehicle class used when a route names a class missing from the catalogue.
FALLBACK_VEHICLE_TYPE_ID = 1

# Angular sectors around the hub used by sector zoning.
N_SECTORS = 8

# Country whose gazetteer entries may fill missing province coordinates.
GAZETTEER_COUNTRY = "ESP"

# Largest side broadcast to every task: by Spark's size estimate of its plan,
# or, when the estimate is unknown or larger, by its row count. Bigger tables
# go through a shuffle join.
BROADCAST_MAX_BYTES = 10 * 1024 * 1024
BROADCAST_MAX_ROWS = 200_000


@dataclass(frozen=True)
class ClockRules:
    """Driver clock used by stop sequencing and the stop timeline."""

    service_min: float = SERVICE_MIN
    driving_limit_min: float = DRIVING_LIMIT_MIN
    rest_min: float = REST_MIN
