"""Column-expression helpers shared by the operators (all JVM-side built-ins)."""

from gridlens.functions.expr import (
    Tariff,
    dec,
    exact_quotient,
    hour_floor,
    money,
    ratio_percent,
    round_to,
    weekday0,
)
