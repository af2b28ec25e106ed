"""Find people who are registered more than once, in spite of different spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters by which two spellings of a name may differ.
MOST_CHANGES = 2


def full_name(first: str, last: str) -> Column:
    """Both names in lower case with single spaces, no-break spaces included; NULL unless both are there."""
    joined = F.lower(F.concat(F.col(first), F.lit(" "), F.col(last)))
    return F.nullif(F.btrim(F.regexp_replace(joined, r"[\s\p{Z}\x{85}]+", " ")), F.lit(""))


#: Where a part of a name can stand in one that is ``shorter_by`` = 0 to 2 characters longer: (shorter_by, number, moved).
#: Of three parts, some part is unchanged with exactly as many changes before it as there are parts before it. So it
#: moved by no more than its number, and the rest of the difference in length is no more than the changes left.
PLACES = [
    (shorter_by, number, moved)
    for shorter_by in range(MOST_CHANGES + 1)
    for number in range(MOST_CHANGES + 1)
    for moved in range(-number, number + 1)
    if abs(shorter_by - moved) <= MOST_CHANGES - number
]


def _parts(names: DataFrame, places: list[tuple[int, int, int]]) -> DataFrame:
    """``names`` once for each of the ``places`` that fits, with ``part``, a hash of the text there."""
    # One row per place first: an expression for all places at once is too long for the JVM to compile.
    rows = names.withColumn("_place", F.explode(F.array(*(F.struct(*map(F.lit, place)) for place in places))))
    shorter_by, number, moved = (F.col(f"_place.col{i}") for i in (1, 2, 3))
    length = F.char_length("name")
    other = length - shorter_by
    begin, end = (F.floor(other * n / (MOST_CHANGES + 1)).cast("int") for n in (number, number + 1))
    fits = (other > 0) & (begin + moved >= 0) & (end + moved <= length)
    part = F.xxhash64(other, number, F.substring("name", begin + moved + 1, end - begin))
    return rows.where(fits).select("birthdate", "name", part.alias("part"))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of distinct names with the same ``birthdate`` that differ by at most two characters.

    ``names`` has distinct rows of birthdate and name. Two changes leave one of three parts of the shorter name as it
    was. So names meet by the hashes of such parts, and not all names of a day are compared.
    Returns birthdate, name, other and distance; a name is also paired with itself, at 0.
    """
    name, other, length, other_length = F.col("name"), F.col("other"), F.char_length("name"), F.char_length("other")
    own = _parts(names, [(0, number, 0) for number in range(MOST_CHANGES + 1)])
    sought = _parts(names, PLACES).withColumnRenamed("name", "other")
    pairs = own.join(sought, ["part", "birthdate"]).where((length < other_length) | ((length == other_length) & (name < other)))
    near = pairs.withColumn("distance", F.levenshtein("name", "other", MOST_CHANGES)).where(F.col("distance") >= 0)
    same = names.select("birthdate", "name", name.alias("other"), F.lit(0).alias("distance"))
    return near.select("birthdate", "name", "other", "distance").distinct().union(same)


def duplicate_customers(raw_customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Pairs of customer ids whose records share a birth date and have almost the same name.

    ``raw_customers`` are CRM records, all versions; ``demographics`` are the cleaned ERP ones. Returns customer_id (the lower),
    duplicate_id and name_distance, the fewest characters to insert, delete or replace over all their records.
    Records without an id, a birth date or one of the names take no part.
    """
    born = demographics.where(F.col("bdate").isNotNull()).select(F.col("cid").alias("_cid"), F.col("bdate").alias("birthdate")).distinct()
    named = raw_customers.select("cst_id", "cst_key", full_name("cst_firstname", "cst_lastname").alias("name")).dropna().distinct()
    people = named.join(born, F.col("cst_key") == F.col("_cid")).select("cst_id", "birthdate", "name").distinct()
    near = similar_names(people.select("birthdate", "name").distinct())
    other = people.select(F.col("cst_id").alias("_other_id"), "birthdate", F.col("name").alias("other"))
    pairs = near.join(people, ["birthdate", "name"]).join(other, ["birthdate", "other"]).where(F.col("cst_id") != F.col("_other_id"))
    ids = (F.least("cst_id", "_other_id").alias("customer_id"), F.greatest("cst_id", "_other_id").alias("duplicate_id"))
    return pairs.groupBy(*ids).agg(F.min("distance").alias("name_distance"))
