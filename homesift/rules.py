"""Thresholds and allowed values used to validate listings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple


class Range(NamedTuple):
    """An interval with inclusive bounds."""

    low: float
    high: float


class Box(NamedTuple):
    """A latitude/longitude bounding box in degrees."""

    lat: Range
    lon: Range


RENT = "rent"
SALE = "sale"

# Defaults for the Czech housing market: residential property types, sentinel strings for missing
# values, plausible living areas in m², plausible CZK per m² (monthly for rents), the country's
# bounding box, and aliases for districts that portals spell differently from the territory register.
RESIDENTIAL_TYPES = ("apartment", "house")
SENTINELS = ("", ".")
LIVING_AREA = Range(16, 500)
PRICE_BANDS = {RENT: Range(50, 1_500), SALE: Range(5_000, 300_000)}
COUNTRY_BOX = Box(lat=Range(48.5, 51.1), lon=Range(12.0, 18.9))
DISTRICT_ALIASES = {"Hlavní město Praha": "Praha", "Ostrava": "Ostrava-město"}


@dataclass(frozen=True)
class Rules:
    """Market-specific configuration for cleaning and validation.

    ``number_scale`` is the number of decimal places kept when prices and areas are parsed. Rounding
    affects range checks: at the default of 0, an area of 15.5 rounds to 16 and passes.
    """

    residential_types: tuple[str, ...] = RESIDENTIAL_TYPES
    sentinels: tuple[str, ...] = SENTINELS
    area: Range = LIVING_AREA
    price_bands: Mapping[str, Range] = field(default_factory=PRICE_BANDS.copy)
    box: Box = COUNTRY_BOX
    district_aliases: Mapping[str, str] = field(default_factory=DISTRICT_ALIASES.copy)
    number_scale: int = 0

    def __post_init__(self) -> None:
        if not self.price_bands:
            raise ValueError("at least one price band is needed")
        for bounds in (self.area, *self.price_bands.values(), *self.box):
            if bounds.low > bounds.high:
                raise ValueError(f"{bounds} is empty")

    @property
    def offer_types(self) -> list[str]:
        """The offer types that have a price band."""
        return list(self.price_bands)

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Rules:
        """Build rules from JSON-like settings, using defaults for omitted keys."""
        parsers = {
            "residential_types": tuple,
            "sentinels": tuple,
            "area": Range._make,
            "price_bands": lambda bands: {
                offer_type: Range(*band) for offer_type, band in bands.items()
            },
            "box": lambda box: Box(Range(*box["lat"]), Range(*box["lon"])),
            "district_aliases": dict,
            "number_scale": int,
        }
        unknown_keys = sorted(set(settings) - set(parsers))
        if unknown_keys:
            raise ValueError(f"unknown rules: {', '.join(unknown_keys)}")
        return cls(**{name: parsers[name](value) for name, value in settings.items()})


DEFAULT_RULES = Rules()
