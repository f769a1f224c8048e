"""Statistical expressions that stay inside Spark.

Correlation is built from regression sums so a constant column gives null instead of an
error. Tail probabilities call the Commons Math library bundled with Spark through
``try_reflect``, row by row on already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(y: Column, x: Column) -> Column:
    """Pearson r over rows where both are present; null if under two pairs or a side is constant."""
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), r)


def chi2_upper_tail(stat: Column, dof: Column) -> Column:
    """P(X > stat) for X chi-square with ``dof`` degrees of freedom."""
    q = F.try_reflect(
        F.lit("org.apache.commons.math3.special.Gamma"), F.lit("regularizedGammaQ"),
        (dof.cast("double") / 2), (stat.cast("double") / 2),
    )
    return F.when((dof > 0) & stat.isNotNull(), q.cast("double"))


def t_two_sided(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    d = dof.cast("double")
    x = d / (d + t * t)
    p = F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
        x, d / 2, F.lit(0.5),
    )
    return F.when((dof > 0) & t.isNotNull(), p.cast("double"))
