"""Inventory rules: the stock pressure label, risk tiers, safety stock and stock status."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, when

from shelfcast.functions.numeric import clip_lower, exceeds, to_flag, from_log_units

# A spike must exceed both recent mean + deviation and recent mean * SPIKE_FACTOR + SPIKE_UNITS.
SPIKE_FACTOR, SPIKE_UNITS = 1.2, 1.0

# Minimum stock pressure probability for each risk tier.
RISK_TIERS = {"high": 0.7, "medium": 0.4, "low": 0.0}

# Stock statuses, their demand-to-inventory ratio thresholds, and the recommended action for each.
RESTOCK = "Restock needed"
WATCH = "Watch"
SAFE = "Safe"
RESTOCK_ABOVE, WATCH_FROM = 0.7, 0.3
ADVICE_BY_STATUS = {
    RESTOCK: "Urgent restock required",
    WATCH: "Monitor inventory",
    SAFE: "Stock sufficient",
}


@dataclass(frozen=True)
class StockPolicy:
    """Inventory policy. A service factor of 1.65 covers 95% of normally distributed demand."""

    lead_time_days: float = 2.0
    service_factor: float = 1.65
    min_safety_stock: float = 2.0
    min_demand_std: float = 1.0

    def levels(self) -> dict[str, Column]:
        """Compute unrounded stock levels from a profile's ``avg_daily_units`` and ``demand_std``."""
        avg_demand = col("avg_daily_units")
        demand_std = clip_lower("demand_std", self.min_demand_std)
        safety_stock = clip_lower(
            demand_std * self.service_factor, self.min_safety_stock
        )
        return {
            "avg_daily_units": avg_demand,
            "demand_std": demand_std,
            "recommended_safety_stock": safety_stock,
            "reorder_point": avg_demand * self.lead_time_days + safety_stock,
        }


DEFAULT_POLICY = StockPolicy()


def pressure_label(units: Column, mean: Column, deviation: Column) -> Column:
    """Return 1 where sales spike above their recent level, as a proxy label for stockouts."""
    return to_flag(
        exceeds(units, greatest(mean + deviation, mean * SPIKE_FACTOR + SPIKE_UNITS))
    )


def risk_tier(probability: Column) -> Column:
    """Map a stock pressure probability to 'high', 'medium' or 'low'."""
    return coalesce(
        *(when(probability >= cutoff, tier) for tier, cutoff in RISK_TIERS.items())
    )


def stock_pressure(demand: Column, inventory: Column) -> Column:
    """Compute the demand-to-inventory ratio, with inventory clipped to at least one unit."""
    return demand / clip_lower(inventory, 1.0)


def stock_status(pressure: Column) -> Column:
    """Map a demand-to-inventory ratio to a stock status."""
    restock_case = when(pressure > RESTOCK_ABOVE, RESTOCK)
    return restock_case.when(pressure >= WATCH_FROM, WATCH).otherwise(SAFE)


def stock_advice(status: Column) -> Column:
    """Map a stock status to the recommended action for planners."""
    return coalesce(
        *(when(status == name, advice) for name, advice in ADVICE_BY_STATUS.items())
    )


def forecast_units(log_forecast: Column | str = "log_forecast") -> Column:
    """Convert a log-scale demand forecast to non-negative units, preserving nulls."""
    units = from_log_units(log_forecast)
    return when(units < 0, 0.0).otherwise(units)


def predicted_risk(probability_col: str = "stockout_probability") -> Column:
    """Convert a stock pressure probability to a binary class label."""
    return to_flag(col(probability_col) > 0.5)
