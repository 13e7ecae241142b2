"""Formal-sector and formal-employment rules as column expressions.

The rules follow the survey's ordered definition: the first matching clause wins and a
comparison against a null answer never matches, which is exactly how Spark evaluates a
``CASE WHEN`` chain. The expressions are pure projections, so they are evaluated once per
row inside the scan's code-generated stage and shared by every breakdown of the cube.
"""

from __future__ import annotations

import logging
import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcube.schema import FORMALITY_INPUTS

log = logging.getLogger(__name__)

# Position in the job (P6430).
PRIVATE_EMPLOYEE, GOVERNMENT, DOMESTIC, OWN_ACCOUNT, EMPLOYER, UNPAID_FAMILY, DAY_LABOURER, UNPAID_OTHER = (
    1, 2, 3, 4, 5, 6, 7, 8)
WAGE_WORKERS = [PRIVATE_EMPLOYEE, DOMESTIC, DAY_LABOURER]
SELF_EMPLOYED = [OWN_ACCOUNT, EMPLOYER]
NO_BUSINESS = [1, 2, 3, 4, 5, 6, 8]  # P6765 answers other than "runs a business" (7)

_INT = "int"


def _c(name: str) -> Column:
    return F.col(name)


def public_sector() -> Column:
    """Industry division 84 (public administration) or 99 (extraterritorial bodies)."""
    return _c("RAMA2D_R4").cast("string").isin("84", "99")


def occupation_skilled() -> Column:
    """1 when the occupation's two-digit group is at most 20, else 0.

    A missing or unreadable occupation reads as group 0 and so counts as skilled.
    """
    group = F.coalesce(F.expr("try_cast(substring(OFICIO_C8, 1, 2) AS INT)"), F.lit(0))
    return F.when(group <= 20, 1).otherwise(0)


def firm_size_large() -> Column:
    """1 for firms of band 4 or more (P3069), 0 for bands up to 3, null when unknown."""
    return F.when(_c("P3069") >= 4, 1).when(_c("P3069") <= 3, 0)


def proxy() -> Column:
    """Firm size for employers, occupation skill for own-account workers."""
    pos = _c("P6430")
    return F.when(pos == EMPLOYER, firm_size_large()).when(pos == OWN_ACCOUNT, occupation_skilled())


def _by_answers(first: Column, second: Column, fallback: Column) -> Column:
    """1 if ``first`` = 1; when ``first`` is 2 or 9, ``second`` 1/2/9 gives 1/0/``fallback``."""
    follow = first.isin(2, 9)
    return (F.when(first == 1, 1)
            .when(follow & (second == 1), 1)
            .when(follow & (second == 2), 0)
            .when(follow & (second == 9), fallback))


def health_cover() -> Column:
    """1 for a wage worker with qualifying health cover, else 0."""
    wage = _c("P6430").isin(*WAGE_WORKERS)
    regime = _c("P6100").isin(1, 2) & _c("P6110").isin(1, 2, 4)
    written_unknown = (_c("P6450") == 2) & ((_c("P6100") == 9) | (_c("P6110") == 9))
    return F.when(wage & (regime | written_unknown), 1).otherwise(0)


def pension_cover() -> Column:
    """1 for a wage worker who is pensioned or contributes to a qualifying fund, else 0."""
    wage = _c("P6430").isin(*WAGE_WORKERS)
    pensioned = _c("P6920") == 3
    contributes = (_c("P6920") == 1) & _c("P6930").isin(1, 2, 3) & _c("P6940").isin(1, 3)
    return F.when(wage & (pensioned | contributes), 1).otherwise(0)


def formal_sector(year: Column | str = "year") -> Column:
    """1 when the work unit is formal, 0 when informal, null when no rule applies."""
    yr = F.col(year) if isinstance(year, str) else year
    pos = _c("P6430")
    p6765, p3067, p3067s1, p6775 = _c("P6765"), _c("P3067"), _c("P3067S1"), _c("P6775")
    self_employed = pos.isin(*SELF_EMPLOYED)
    business = self_employed & (p6765 == 7)
    registered = business & (p3067 == 1) & (p3067s1 == 1)
    registered_lapsed = business & (p3067 == 1) & (p3067s1 == 2)
    unregistered = business & (p3067 == 2)

    wage_rule = _by_answers(_c("P3045S1"), _c("P3046"), firm_size_large())
    no_business_rule = _by_answers(_c("P3065"), _c("P3066"), proxy())
    by_registration_year = F.when(_c("P3067S2") >= yr - 1, 1).otherwise(0)
    by_bookkeeping = (F.when(p6775 == 1, 1).when(p6775 == 2, 0)
                      .when(p6775 == 3, occupation_skilled()).when(p6775 == 9, proxy()))
    unregistered_rule = (F.when((p6775 == 1) & (_c("P3068") == 1), 1)
                         .when((p6775 == 1) & _c("P3068").isin(2, 3, 9), 0)
                         .when(p6775 == 2, 0)
                         .when(p6775 == 3, occupation_skilled())
                         .when(p6775 == 9, proxy()))
    return (F.when(public_sector(), 1)
            .when(pos.isin(UNPAID_FAMILY, UNPAID_OTHER), 0)
            .when(pos == GOVERNMENT, 1)
            .when(pos.isin(PRIVATE_EMPLOYEE, DAY_LABOURER), wage_rule)
            .when(self_employed & p6765.isin(*NO_BUSINESS), no_business_rule)
            .when(registered, by_registration_year)
            .when(registered_lapsed, by_bookkeeping)
            .when(unregistered, unregistered_rule)
            .cast(_INT))


def formal_employment(year: Column | str = "year") -> Column:
    """1 for formal employment, 0 for informal; null for self-employed with no sector verdict."""
    pos = _c("P6430")
    covered = (health_cover() == 1) & (pension_cover() == 1)
    return (F.when(pos == GOVERNMENT, 1)
            .when(pos.isin(*SELF_EMPLOYED), formal_sector(year))
            .when(pos.isin(*WAGE_WORKERS), F.when(covered | public_sector(), 1).otherwise(0))
            .otherwise(0)
            .cast(_INT))


def affiliation_rule() -> Column:
    """Simpler rule for waves without the full questions: informal when employed and not affiliated."""
    return F.when((_c("OCI") == 1) & (_c("P6090") == 2), 0).otherwise(1).cast(_INT)


def formality_rule(df: DataFrame, year: str = "year") -> tuple[Column, str]:
    """Pick the formal-employment expression the columns of ``df`` allow.

    Returns the expression and the name of the rule: an existing ``formal_employment``
    column; the full rule when all twenty inputs exist; the affiliation rule when only
    ``P6090`` is there; otherwise null (unknown) for everyone.
    """
    cols = set(df.columns)
    if "formal_employment" in cols:
        return F.col("formal_employment").cast(_INT), "given"
    if all(c in cols for c in FORMALITY_INPUTS):
        return formal_employment(year), "full"
    missing = sorted(c for c in FORMALITY_INPUTS if c not in cols)
    if "P6090" in cols:
        msg = f"formality inputs missing ({', '.join(missing)}); using the affiliation fallback rule"
        log.warning(msg)
        warnings.warn(msg, stacklevel=2)
        return affiliation_rule(), "affiliation"
    msg = f"formality inputs missing ({', '.join(missing)}) and no P6090; formality unknown"
    log.warning(msg)
    warnings.warn(msg, stacklevel=2)
    return F.lit(None).cast(_INT), "unknown"
