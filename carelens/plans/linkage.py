"""Links between clinical and billing patients by learned agreement weights.

A clinical and a billing record are a candidate pair if their birth dates or
phone numbers are equal. How much each field's agreement says is learned from
all candidates at once, by a mixture of matches and non-matches.

What a pair contributes is only which fields agree, differ or are missing. How
many pairs there are of each kind follows from value counts: for every set of
fields, records with equal values are counted on either side, multiplied, and
pairs that also agree elsewhere are taken off. So a birth date that very many
records share costs nothing, and pairs are only formed for kinds that are
probable matches.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import rules as R
from carelens.sources.snapshots import materialize
from carelens.sources.tables import Warehouse

FIELDS = ("first_name", "last_name", "dob", "phone")
BLOCKING = ("dob", "phone")
FILLER_PHONE = "0000000000"

Kind = tuple[frozenset, frozenset]  # fields that agree, fields that are missing on either side


def _name(name: str) -> Column:
    return F.nullif(R.norm_name(name), F.lit(""))


def phone_digits(number: Column) -> Column:
    """The number's digits, whatever its format; NULL if there are none or it is the filler."""
    digits = F.regexp_replace(number, "[^0-9]", "")
    return F.when((digits != "") & (digits != FILLER_PHONE), digits)


def clinical_records(patient: DataFrame) -> DataFrame:
    """``patient_id`` and the comparable fields of clinical patients."""
    return patient.select("patient_id", _name("first_name").alias("first_name"), _name("last_name").alias("last_name"), "dob",
                          phone_digits(F.col("preferred_phone_number")).alias("phone"))


def billing_records(dim_patient: DataFrame, patient_phone: DataFrame) -> DataFrame:
    """``patient_key`` and the comparable fields of billing patients."""
    return dim_patient.join(patient_phone.select("patient_key", "phone_number"), "patient_key", "left").select(
        "patient_key", _name("first_name").alias("first_name"), _name("last_name").alias("last_name"), "dob",
        phone_digits(F.col("phone_number")).alias("phone"))


def _missing(fields) -> Column:
    """Bit mask of the fields that a record lacks."""
    return sum((F.when(F.col(f).isNull(), 1 << FIELDS.index(f)).otherwise(0) for f in fields), F.lit(0))


def _field_sets() -> list[frozenset]:
    sets = [frozenset(s) for n in range(1, len(FIELDS) + 1) for s in combinations(FIELDS, n)]
    return [s for s in sets if s & set(BLOCKING)]


def kinds_of_pairs(clinical: DataFrame, billing: DataFrame) -> dict[Kind, int]:
    """Number of candidate pairs of every kind, without forming any pair."""
    counts = None
    for n, equal in enumerate(_field_sets()):
        def grouped(rows: DataFrame, side: str) -> DataFrame:
            known = rows.where(" and ".join(f"{f} is not null" for f in equal))
            rest = _missing(f for f in FIELDS if f not in equal)
            return known.groupBy(*sorted(equal), rest.alias(f"{side}_missing")).agg(F.count(F.lit(1)).alias(side))

        both = grouped(clinical, "left").join(grouped(billing, "right"), sorted(equal)).groupBy(
            F.lit(n).alias("set"), F.col("left_missing").bitwiseOR(F.col("right_missing")).alias("missing")).agg(
            F.sum(F.col("left") * F.col("right")).alias("pairs"))
        counts = both if counts is None else counts.unionByName(both)
    at_least = defaultdict(int)  # pairs that agree in these fields, and perhaps in others too
    for row in counts.collect():
        at_least[_field_sets()[row["set"]], frozenset(f for k, f in enumerate(FIELDS) if row["missing"] >> k & 1)] = row["pairs"]
    kinds = {}
    for equal, missing in list(at_least):
        exact = sum((-1) ** len(more - equal) * at_least.get((more, missing), 0) for more in _field_sets() if more >= equal)
        if exact:
            kinds[equal, missing] = exact
    return kinds


def match_probabilities(kinds: dict[Kind, int]) -> dict[Kind, float]:
    """Probability that a pair of each kind is a match, by expectation maximisation over all of them.

    It starts from one match in ten candidates whose fields agree nine times in
    ten, against once in ten among the others, and ends when no parameter moves
    by more than 1e-10. Missing fields are skipped.
    """
    names = list(kinds)
    n = np.array([kinds[k] for k in names], float)
    agrees = np.array([[f in equal for f in FIELDS] for equal, _ in names], float).reshape(-1, len(FIELDS))
    known = np.array([[f not in missing for f in FIELDS] for _, missing in names], float).reshape(-1, len(FIELDS))
    share, rates = 0.1, np.array([[0.9] * len(FIELDS), [0.1] * len(FIELDS)])

    def probability() -> np.ndarray:
        fits = [np.prod(np.where(known > 0, np.where(agrees > 0, r, 1 - r), 1), axis=1) for r in rates]
        match, other = share * fits[0], (1 - share) * fits[1]
        return match / (match + other)

    change = np.inf if len(names) else 0
    while change > 1e-10:
        p = probability()
        weights = np.array([n * p, n * (1 - p)])
        total, hits = weights @ known, weights @ (agrees * known)
        new_rates = np.clip(np.where(total > 0, hits / np.where(total > 0, total, 1), rates), 1e-6, 1 - 1e-6)
        new_share = weights[0].sum() / n.sum()
        change = max(abs(new_share - share), np.abs(new_rates - rates).max())
        share, rates = new_share, new_rates
    return dict(zip(names, probability().tolist())) if names else {}


def probable_pairs(clinical: DataFrame, billing: DataFrame, probabilities: dict[Kind, float], min_probability: float) -> DataFrame:
    """Pairs of records whose kind has at least ``min_probability``.

    Records meet by the fields that must agree and by what they lack, so pairs
    of other kinds are hardly formed.
    """
    def mask(fields) -> int:
        return sum(1 << FIELDS.index(f) for f in fields)

    probable = defaultdict(dict)
    for (equal, missing), p in probabilities.items():
        if p >= min_probability:
            probable[equal][mask(missing)] = p
    columns = ["patient_id", "patient_key", *(f"{f}_agrees" for f in FIELDS), "match_probability"]
    schema = "patient_id long, patient_key long, " + ", ".join(f"{f}_agrees int" for f in FIELDS) + ", match_probability double"
    out = clinical.sparkSession.createDataFrame([], schema)
    for equal, kinds in probable.items():
        lacks = [(a, b, p) for m, p in kinds.items() for a in range(m + 1) for b in range(m + 1) if a | b == m]
        allowed = F.broadcast(clinical.sparkSession.createDataFrame(lacks, "_left int, _right int, match_probability double"))
        left = clinical.select("patient_id", *(F.col(f).alias(f"_{f}") for f in FIELDS), _missing(FIELDS).alias("_left"))
        right = billing.withColumn("_right", _missing(FIELDS)).join(allowed, "_right")
        same = (left["_left"] == right["_left"])
        for f in sorted(equal):
            same = same & (F.col(f"_{f}") == F.col(f))
        for f in sorted(set(FIELDS) - equal):
            same = same & F.coalesce(F.col(f"_{f}") != F.col(f), F.lit(True))
        pairs = left.join(right, same).select(
            "patient_id", "patient_key", *((F.col(f"_{f}") == F.col(f)).cast("int").alias(f"{f}_agrees") for f in FIELDS),
            "match_probability")
        out = out.unionByName(pairs.select(*columns))
    return out


def probabilistic_patient_links(spark: SparkSession, source_dir: str, min_probability: float = 0.5) -> DataFrame:
    """Pairs of clinical and billing patients that are probably the same person, without relying on record numbers."""
    w = Warehouse(spark, source_dir)
    clinical = materialize(clinical_records(w.patient), "clinical_records")
    billing = materialize(billing_records(w.dim_patient, w.patient_phone), "billing_records")
    return probable_pairs(clinical, billing, match_probabilities(kinds_of_pairs(clinical, billing)), min_probability)
