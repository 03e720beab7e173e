"""Output labels and the column expressions that select and format them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    get,
    lit,
    weekday,
    when,
)

# Stored codes for hourly actions, run statuses and check statuses.
HEATING = "heating"
VENTILATION = "ventilation"
NO_ACTION = "none"
RUNNING = "running"
SUCCESS = "success"
ERROR = "error"
PASSED, FAILED = "passed", "failed"

# Estonian labels for the marts and reports. Downstream consumers match on these exact strings.
SUITABILITY = {
    HEATING: "Küte vajalik",
    VENTILATION: "Ventilatsioon vajalik",
    NO_ACTION: "Temperatuur sobiv",
}
REASONS = {
    HEATING: "Hinnanguline sisetemperatuur alla {low}°C",
    VENTILATION: "Hinnanguline sisetemperatuur üle {high}°C",
    NO_ACTION: "Hinnanguline sisetemperatuur sobivas vahemikus",
}
ACTIVITIES = {HEATING: "Küte", VENTILATION: "Ventilatsioon"}
HIGH_DEMAND = "Kõrgem energiavajadus"
MODERATE_DEMAND = "Mõõdukas energiavajadus"
LOW_DEMAND = "Madal energiavajadus"
ACTION_HOURS_PRICE = "Reeglipõhised tunnid"
DAY_MEAN_PRICE = "Päeva keskmine"
RULE_COST = "Reeglipõhine kulu"
SAVINGS = "Sääst"
NO_DEMAND = "Vajadus puudub"
HOURS_CARD = "Tegevustunnid"
HOURS_NOTE = "Küte %d h, ventilatsioon %d h"
PRICE_CARD = "Reeglipõhine keskmine elektrihind"
PRICE_NOTE = "Päeva keskmine %s"
COST_CARD = "Päevane kulu"
COST_NOTE = "Pidev %s, sääst %s"
CHECKS = "Andmekvaliteedi kontrollid"
CHECKS_WITH_PROBLEMS = "Andmekvaliteedi kontrollid (%d probleemset testi)"
DEFAULT_COUNTRY = "Eesti"
UNKNOWN_COUNTY = "Täpsustamata"
DEFAULT_LOCATION_TYPE = "asula"
WEEKDAY_LETTERS = ["E", "T", "K", "N", "R", "L", "P"]

# Placeholder for a grouping column in subtotal rows.
ALL = "*"


def translate(code: Column, labels_by_code: Mapping[str, str]) -> Column:
    """Map ``code`` to its label, or null if it has no mapping."""
    return coalesce(
        *(when(code == key, label) for key, label in labels_by_code.items())
    )


def concat_matching_labels(
    conditions: Mapping[str, Column], separator: str = ","
) -> Column:
    """Concatenate the labels of all true conditions in order, or return an empty string if none match."""
    return concat_ws(
        separator, *(when(condition, label) for label, condition in conditions.items())
    )


def text_or_default(column: str, default: str) -> Column:
    """Replace null or empty strings with ``default``. Whitespace-only strings are preserved."""
    return when(col(column) != "", col(column)).otherwise(default)


def format_short_date(date: Column | str) -> Column:
    """Format a date as ``31.05``."""
    return date_format(date, "dd.MM")


def format_long_date(date: Column | str) -> Column:
    """Format a date as ``31.05.2026``."""
    return date_format(date, "dd.MM.yyyy")


def format_weekday_date(date: Column | str) -> Column:
    """Format a date prefixed with its Estonian weekday initial, as in ``P 31.05``."""
    return concat_ws(
        " ", get(lit(WEEKDAY_LETTERS), weekday(date)), format_short_date(date)
    )


def euro_text(amount: str) -> Column:
    """Format a decimal amount as ``1.10 €``."""
    return concat(col(amount).cast("decimal(18,2)").cast("string"), lit(" €"))


def format_unit_price(price_eur_kwh: Column) -> Column:
    """Format a decimal price as ``0.0420 €/kWh``. Null means no energy was needed (``NO_DEMAND``)."""
    price_text = price_eur_kwh.cast("decimal(18,4)").cast("string")
    return coalesce(concat(price_text, lit(" €/kWh")), lit(NO_DEMAND))
