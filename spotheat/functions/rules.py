"""Control rules that determine when the equipment runs and its hourly cost."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from spotheat.functions import labels
from spotheat.functions.money import MWH_PER_KWH


@dataclass(frozen=True)
class Rules:
    """Model parameters for all results, and the column expressions derived from them.

    A greenhouse is assumed to be ``heat_gain_c`` warmer than the outside air. It is heated strictly
    below ``low_limit_c`` and ventilated strictly above ``high_limit_c``. Price never affects the
    action. Methods take the name of the *outside* temperature column, which defaults to
    ``temperature_c``.
    """

    heat_gain_c: int = 5
    low_limit_c: int = 12
    high_limit_c: int = 28
    equipment_kw: int = 5
    action_score: int = 40
    idle_score: int = 100
    moderate_demand_hours: int = 6
    high_demand_hours: int = 12
    high_price_eur_mwh: int = 100
    time_zone: str = "Europe/Tallinn"
    price_area: str = "ee"
    temperature_range_c: tuple[int, int] = (-50, 50)
    latitude_range: tuple[int, int] = (57, 60)
    longitude_range: tuple[int, int] = (21, 29)

    def __post_init__(self) -> None:
        if self.low_limit_c > self.high_limit_c:
            raise ValueError("low_limit_c must not lie above high_limit_c")

    @property
    def heating_below_c(self) -> int:
        """The outside temperature below which the greenhouse is heated."""
        return self.low_limit_c - self.heat_gain_c

    @property
    def ventilation_above_c(self) -> int:
        """The outside temperature above which the greenhouse is ventilated."""
        return self.high_limit_c - self.heat_gain_c

    def inside(self, temperature_col: str = "temperature_c") -> Column:
        """Estimate the temperature inside the greenhouse."""
        return col(temperature_col) + self.heat_gain_c

    def heats(self, temperature_col: str = "temperature_c") -> Column:
        """Check whether the hour requires heating."""
        return col(temperature_col) < self.heating_below_c

    def ventilates(self, temperature_col: str = "temperature_c") -> Column:
        """Check whether the hour requires ventilation."""
        return col(temperature_col) > self.ventilation_above_c

    def acts(self, temperature_col: str = "temperature_c") -> Column:
        """Check whether the hour requires heating or ventilation (an *action hour*)."""
        return self.heats(temperature_col) | self.ventilates(temperature_col)

    def action(self, temperature_col: str = "temperature_c") -> Column:
        """Return ``heating``, ``ventilation`` or ``none``. A null temperature returns null, not ``none``."""
        return (
            when(self.heats(temperature_col), labels.HEATING)
            .when(self.ventilates(temperature_col), labels.VENTILATION)
            .when(col(temperature_col).isNotNull(), labels.NO_ACTION)
        )

    def reason(self, action: Column) -> Column:
        """Return the explanation for an action, including the applicable temperature limit."""
        limits = {"low": self.low_limit_c, "high": self.high_limit_c}
        return labels.translate(
            action,
            {
                code: template.format(**limits)
                for code, template in labels.REASONS.items()
            },
        )

    def cost(self, price_eur_mwh: Column) -> Column:
        """Compute the exact cost in euros of one operating hour, or of several given the sum of their prices."""
        return price_eur_mwh * lit(self.equipment_kw * MWH_PER_KWH)

    def demand_band(self, action_hours: Column) -> Column:
        """Label daily demand as high, moderate or low. Thresholds are not prorated for partial days."""
        return (
            when(action_hours >= self.high_demand_hours, labels.HIGH_DEMAND)
            .when(action_hours >= self.moderate_demand_hours, labels.MODERATE_DEMAND)
            .otherwise(labels.LOW_DEMAND)
        )

    def plausible(self, temperature_col: str = "temperature_c") -> Column:
        """Check that the temperature is in the valid range, to rule out sentinel values. Null input returns null."""
        return col(temperature_col).between(*self.temperature_range_c)

    def in_region(self) -> Column:
        """Check whether ``latitude`` and ``longitude`` are both non-null and within the supported region."""
        latitude = col("latitude")
        longitude = col("longitude")
        in_bounds = latitude.between(*self.latitude_range) & longitude.between(
            *self.longitude_range
        )
        return coalesce(in_bounds, lit(False))


DEFAULT_RULES = Rules()
