"""What explains the pay gap between men and women: education, sector and age."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcube.operators.median import finite
from laborcube.schema import INCOME, WEIGHT

PARTS = {"education_part": "P3042_label", "sector_part": "RAMA2D_R4_label", "age_part": "grupo_edad"}
RESULT = "year int, gap double, education_part double, sector_part double, age_part double, unexplained_part double, n_valid long"


def _year_parts(cells: pd.DataFrame) -> pd.DataFrame:
    """Fit one year's cells and split its gap."""
    women, weight, pay = (cells[c].to_numpy(float) for c in ("woman", "w", "wy"))
    men = 1 - women
    if not women.any() or not men.any():
        return pd.DataFrame([], columns=[c.split()[0] for c in RESULT.split(", ")])
    levels = [pd.get_dummies(cells[c].astype(object), dummy_na=True).to_numpy(float) for c in PARTS.values()]
    terms = np.hstack([np.ones((len(cells), 1)), women[:, None], *levels])
    root = np.sqrt(weight)
    # Cells weigh as much as their people, and their mean is all a fit on the same terms sees of them.
    found = np.linalg.lstsq(terms * root[:, None], pay / root, rcond=None)[0]
    shares = men * weight / (men @ weight) - women * weight / (women @ weight)
    row, at = {"year": cells["year"].iloc[0], "gap": shares @ (pay / weight), "unexplained_part": -found[1], "n_valid": cells["n"].sum()}, 2
    for part, level in zip(PARTS, levels):
        row[part] = (shares @ level) @ found[at:at + level.shape[1]]
        at += level.shape[1]
    return pd.DataFrame([row])[[c.split()[0] for c in RESULT.split(", ")]]


def explain_pay_gap(labelled: DataFrame) -> DataFrame:
    """Each year's gap in mean log income, men's less women's, as parts that sum to it.

    A weighted regression of log income on sex, education, sector and age gives each answer a worth. The
    difference between the sexes in how often an answer occurs, times its worth, is explained; the rest isn't.
    The regression needs only the sums of each combination of answers, so people are added up first. Years
    with one sex only have no row. ``labelled`` has the labels of education and sector and the age band.
    """
    pay, weight = F.col(INCOME).cast("double"), F.col(WEIGHT).cast("double")
    earners = labelled.where((F.col("OCI") == 1) & F.col("P3271").isin(1, 2) & finite(pay) & (pay > 0) & finite(weight) & (weight > 0))
    cells = earners.groupBy("year", (F.col("P3271") == 2).cast("int").alias("woman"), *PARTS.values()).agg(
        F.sum(weight).alias("w"), F.sum(weight * F.log(pay)).alias("wy"), F.count("*").alias("n"))
    return cells.groupBy("year").applyInPandas(_year_parts, RESULT)
