"""Duplicate customers against a comparison of all pairs. All names are made up for the test."""

import datetime as dt
import random
import re
from itertools import combinations

from tiermart.plans.duplicates import PLACES, _parts, duplicate_customers, similar_names


def changes(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_duplicates_equal_comparing_all_pairs(spark):
    rnd = random.Random(4)
    days = [dt.date(1980, 1, 1), dt.date(1990, 5, 5), None]
    born = [(f"k{i}", rnd.choice(days)) for i in range(150)] + [("k1", days[0]), ("k1", days[1]), ("unknown", days[0])]
    rows = [(None, "k1", "ab", "c"), (3, None, "ab", "c"), (4, "k1", None, "c"), (5, "k1", "ab", None), (6, "k1", " ", "  "), (7, "k1", "A", "")]
    for i in range(300):
        first, last = ("".join(rnd.choices("abÉ𝒳  ", k=rnd.randint(1, 5))) for _ in range(2))
        rows.append((rnd.randint(-50, 200), f"k{rnd.randrange(160)}", first, last))
    people = set()
    for number, key, first, last in rows + rows[:20]:
        if None not in (number, key, first, last):
            name = re.sub(r"\s+", " ", f"{first} {last}".lower()).strip()
            people |= {(number, day, name) for k, day in born if k == key and day and name}
    expected = {}
    for (a, day, name), (b, other_day, other) in combinations(people, 2):
        if a != b and day == other_day and changes(name, other) <= 2:
            pair = min(a, b), max(a, b)
            expected[pair] = min(expected.get(pair, 9), changes(name, other))
    found = duplicate_customers(
        spark.createDataFrame(rows + rows[:20], "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string"),
        spark.createDataFrame(born, "cid string, bdate date"),
    ).collect()
    assert set(expected.values()) == {0, 1, 2}
    assert len(found) == len(expected) and {(r.customer_id, r.duplicate_id): r.name_distance for r in found} == expected


def test_names_meet_at_few_places(spark):
    """Each name is looked up at twelve places at most, which finds every name within two changes."""
    day, name = dt.date(1980, 1, 1), "mara lind"
    assert _parts(spark.createDataFrame([(day, name)], "birthdate date, name string"), PLACES).count() == 12
    once = {name[:i] + put + name[i + cut :] for i in range(len(name) + 1) for put, cut in (("", 1), ("x", 0), ("x", 1))}
    twice = {n[:i] + put + n[i + cut :] for n in once for i in range(len(n) + 1) for put, cut in (("", 1), ("y", 0), ("y", 1))}
    found = similar_names(spark.createDataFrame([(day, n) for n in once | twice | {name}], "birthdate date, name string"))
    near = {r["name"] if r["other"] == name else r["other"] for r in found.where(f"'{name}' IN (name, other)").collect()}
    assert near == once | twice | {name}
