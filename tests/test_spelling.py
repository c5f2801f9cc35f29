"""Misspelled references against a comparison of all pairs. All names are made up for the test."""

from __future__ import annotations

import random

from skyledger import schemas
from skyledger.operators.lookups import Lookups
from skyledger.operators.spelling import DISTANCE, misspelled_references
from tests.test_contract_cases import legs_of


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_finds_every_nearest_value(spark):
    rng = random.Random(5)

    def words(n):
        return sorted({"".join(rng.choices("ABÉ𝄞", k=rng.randrange(0, 9))) for _ in range(n)})

    known = {"aircraft": words(40), "pilot": words(40)}
    lookups = Lookups.build(
        spark.createDataFrame([(w, i) for i, w in enumerate(known["aircraft"])], schemas.AIRCRAFT),
        spark.createDataFrame([("Zeppelin Tours", 1), ("Zeppelin Tour", None)], schemas.FLIGHT_CUSTOMER),
        spark.createDataFrame([(i, w, i) for i, w in enumerate(known["pilot"])], schemas.PILOT),
        spark.createDataFrame([], schemas.AIRPORT),
    )
    unknown = words(120)
    legs = legs_of(spark, [{"ac": w, "pic": w} for w in unknown] + [{"customer": c} for c in ("zeplin tours ", "Zeppelin Tour", "ZEPPELIN TOURS", None)])
    got = {tuple(r) for r in misspelled_references(legs, lookups).collect()}
    expected = {
        ("customer", "zeplin tours ", "Zeppelin Tours", 1, 2, 1),
        ("customer", "Zeppelin Tour", "Zeppelin Tours", 1, 1, 1),
    }
    for kind, values in known.items():
        for w in set(unknown) - set(values):
            near = [distance(w, v) for v in values]
            if min(near) <= DISTANCE[kind]:
                expected |= {(kind, w, v, i, d, 1) for i, (v, d) in enumerate(zip(values, near)) if d == min(near)}
    assert got == expected
