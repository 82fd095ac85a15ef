"""Statistical Column expressions used by the drift checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Shares below this floor are raised to it before taking logarithms.
PSI_FLOOR = 0.0001


def psi_term(share_base: Column, share_current: Column, floor: float = PSI_FLOOR) -> Column:
    """One bucket's population stability term, (b - c) ln(b / c), floored shares."""
    b = F.greatest(share_base, F.lit(floor))
    c = F.greatest(share_current, F.lit(floor))
    return (b - c) * F.log(b / c)


def ks_p_value(stat: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Large-sample two-sided p-value of the two-sample KS statistic.

    lambda = D sqrt(nm / (n + m)); p = 2 sum_{k=1..terms} (-1)^(k-1)
    exp(-2 k^2 lambda^2), clipped to [0, 1], and 1 when lambda < 0.2.
    """
    n, m = n.cast("double"), m.cast("double")
    lam = stat * F.sqrt(n * m / (n + m))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, k: acc + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * k * k * lam * lam),
    )
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(p)
