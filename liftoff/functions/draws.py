"""Repeatable uniform draws and the rounding of synthetic measures.

A draw is a pure function of (seed, salt, key), so reruns, repartitioning and
other engines give the same values: the first 8 hex digits of the MD5 digest of
'<seed>:<salt>:<key>', read as an unsigned 32-bit integer, divided by 2^32.
"""

from __future__ import annotations

from liftoff.functions import sql_literal

DEFAULT_SEED = 42
MASS_SALT = "mass"
DELAY_SALT = "delay"
# Ranges of the synthetic measures: kilograms per payload, minutes of delay.
MASS_RANGE = (2000.0, 6000.0)
DELAY_RANGE = (0.0, 120.0)


def uniform_draw(key: str, salt: str, seed: int = DEFAULT_SEED) -> str:
    """A draw in [0, 1) for the key expression ``key``."""
    prefix = sql_literal(f"{seed}:{salt}:")
    return (
        f"(CAST(conv(substr(md5(concat({prefix}, {key})), 1, 8), 16, 10) AS BIGINT)"
        f" / 4294967296D)"
    )


def scaled(draw: str, low: float, high: float) -> str:
    """The draw mapped onto [low, high)."""
    return f"({low!r}D + {high - low!r}D * {draw})"


def round2(value: str) -> str:
    """Two decimals, halves to even (as Python's ``round(x, 2)`` on the value)."""
    return f"bround({value}, 2)"


def to_int_half_up(value: str) -> str:
    """Nearest integer, halves away from zero (PostgreSQL's assignment cast)."""
    return f"CAST(round({value}, 0) AS INT)"


def mass_2dp(payload_count: str, key: str, seed: int = DEFAULT_SEED,
             mass_range: tuple[float, float] = MASS_RANGE) -> str:
    """Payload count times one draw per launch, to two decimals."""
    per_payload = scaled(uniform_draw(key, MASS_SALT, seed), *mass_range)
    return round2(f"({payload_count} * {per_payload})")


def delay_2dp(key: str, seed: int = DEFAULT_SEED,
              delay_range: tuple[float, float] = DELAY_RANGE) -> str:
    """One draw per launch in minutes, to two decimals."""
    return round2(scaled(uniform_draw(key, DELAY_SALT, seed), *delay_range))
