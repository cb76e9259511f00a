"""Maker codes, rule profiles and charge states."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule profile names.
PROFILE_F1 = "f1"
PROFILE_F5 = "f5"
PROFILE_DROPPED = "dropped"
PROFILE_DEVICE = "device"

CHARGING = 1
NOT_CHARGING = 2


def factory_code(text: Column | str = "vehiclefactory") -> Column:
    """The maker code text as an integer: trimmed, leading zeros allowed.

    Null, empty or non-numeric text gives null.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))


def rule_profile(factory: Column | str = "factory") -> Column:
    """Which rules judge a frame: maker 1 and 5 have their own, 2 and 6 are
    not monitored, every other maker (or none) alarms on its own flags."""
    col = F.col(factory) if isinstance(factory, str) else factory
    return (F.when(col == 1, F.lit(PROFILE_F1))
            .when(col == 5, F.lit(PROFILE_F5))
            .when(col.isin(2, 6), F.lit(PROFILE_DROPPED))
            .otherwise(F.lit(PROFILE_DEVICE)))


def charge_state(status: Column | str = "chargestatus") -> Column:
    """1 (charging) for status 1 or 4, 2 for any other code, null stays null."""
    col = F.col(status) if isinstance(status, str) else status
    return (F.when(col.isin(1, 4), F.lit(CHARGING))
            .when(col.isNotNull(), F.lit(NOT_CHARGING))
            .cast("int"))
