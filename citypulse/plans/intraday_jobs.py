"""Entry points for the hourly and residual queries. Each takes ``(spark, base)``."""

from __future__ import annotations

from citypulse.operators import facts, intraday
from citypulse.plans.jobs import city_day_facts


def intraday_profile(spark, base):
    return intraday.intraday_profile(city_day_facts(spark, base))


def intraday_shift(spark, base, lookback: int = intraday.SHIFT_LOOKBACK):
    return intraday.intraday_shift(city_day_facts(spark, base), lookback)


def intraday_zscores(spark, base):
    return intraday.intraday_zscores(city_day_facts(spark, base))


def residual_signals(spark, base):
    return intraday.residual_signals(facts.daily_sales(city_day_facts(spark, base)))
