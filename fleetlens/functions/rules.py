"""Channel rules: which direction is bad and the three sets of limits.

Hard limits raise health alerts, soft limits feed early warnings, critical values are what
forecasts extrapolate to. All comparisons are strict, and a null or NaN reading never
breaches anything.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.columns import clean


@dataclass(frozen=True)
class ChannelRule:
    channel: str
    upper: bool  # True when readings above the limit are bad
    hard: float
    soft_margin: float
    critical: float
    slope_gate_per_min: float

    @property
    def soft(self) -> float:
        # the warning limit sits one margin on the safe side of the hard limit
        return self.hard - self.soft_margin if self.upper else self.hard + self.soft_margin


# Default limits per channel: hard (alarm), soft margin, critical (forecast), slope gate.
DEFAULT_RULES = (
    ChannelRule("motor_temp", True, 55.0, 10.0, 85.0, 0.5),
    ChannelRule("motor_current", True, 2.5, 0.5, 4.5, 0.05),
    ChannelRule("battery_pct", False, 20.0, 10.0, 10.0, -2.0),
)

CHANNELS = tuple(r.channel for r in DEFAULT_RULES)


def rules_with(hard_limits: dict[str, float] | None = None, rules=DEFAULT_RULES):
    """Rules with some hard limits replaced; unknown channel names are ignored.

    The soft limit follows the hard limit, keeping its margin.
    """
    hard_limits = hard_limits or {}
    return tuple(
        replace(r, hard=float(hard_limits[r.channel])) if hard_limits.get(r.channel) is not None else r
        for r in rules
    )


def past(value: Column, limit: float | Column, upper: bool) -> Column:
    """True when ``value`` is strictly past ``limit``; false for null or NaN."""
    v = clean(value)
    cond = v > limit if upper else v < limit
    return F.coalesce(cond, F.lit(False))


def breach(rule: ChannelRule, limit: float | None = None) -> Column:
    return past(F.col(rule.channel), rule.hard if limit is None else limit, rule.upper)


def soft_crossing(rule: ChannelRule) -> Column:
    return past(F.col(rule.channel), rule.soft, rule.upper)


def threshold_reasons(rules=DEFAULT_RULES) -> Column:
    """Array of breached channel names, in rule order."""
    return F.array_compact(F.array(*[F.when(breach(r), F.lit(r.channel)) for r in rules]))


def any_breach(rules=DEFAULT_RULES) -> Column:
    out = F.lit(False)
    for r in rules:
        out = out | breach(r)
    return out
