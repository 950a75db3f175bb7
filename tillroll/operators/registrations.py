"""Finding customers who registered twice.

Two registrations of one person rarely agree in everything: a name is
misspelt, a date mistyped, a card replaced. How much each agreement or
difference says is learned from the table itself by expectation-maximisation:
how often different people agree by chance is counted over all registrations,
how often one person's registrations agree is estimated from the pairs found.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.scalars import parse_us_date
from tillroll.session import write_intermediate

SAME, NEAR, OTHER, UNKNOWN = 2, 1, 0, -1

# What is compared. "person" is the first name with the gender, as names depend on it.
COMPARED = ["person", "birthdate", "home_store", "customer_email", "loyalty_card_number", "customer_since"]

# A birthdate in which one part may be mistaken.
DATE_PARTS = {"no_year": "MM-dd", "no_month": "yyyy--dd", "no_day": "yyyy-MM"}

# Registrations are compared if they agree in all columns of one of these sets.
BLOCKS = [
    ["birthdate", "home_store"], ["birthdate", "person"], ["customer_email"], ["loyalty_card_number"],
    *[[part, "person", "home_store"] for part in DATE_PARTS],
]


def _described(raw: DataFrame) -> DataFrame:
    """The compared columns as text; a missing value stays null and counts neither for nor against."""
    tidy = lambda c: F.lower(F.trim(F.col(c).cast("string")))
    born = parse_us_date("birthdate")
    return raw.select(
        F.col("customer_id").alias("id"), tidy("customer_first_name").alias("name"), tidy("gender").alias("gender"),
        F.concat_ws("/", tidy("customer_first_name"), tidy("gender")).alias("person"),
        born.cast("string").alias("birthdate"), parse_us_date("customer_since").cast("string").alias("customer_since"),
        *[tidy(c).alias(c) for c in ["home_store", "customer_email", "loyalty_card_number"]],
        *[F.date_format(born, form).alias(part) for part, form in DATE_PARTS.items()],
    ).withColumn("person", F.when(F.col("name").isNotNull() & F.col("gender").isNotNull(), F.col("person"))).distinct()


def _chance(people: DataFrame) -> tuple[int, dict[str, dict[int, float]]]:
    """The number of all pairs, and the share of them at each level of agreement."""
    traits = [*COMPARED, *DATE_PARTS]
    values = people.unpivot(["id"], traits, "trait", "value").where(F.col("value").isNotNull())
    counts = values.groupBy("trait", "value").agg(F.count(F.lit(1)).cast("double").alias("n"))
    agreeing = {r[0]: r[1] for r in counts.groupBy("trait").agg(F.sum(F.expr("n * (n - 1) / 2"))).collect()}
    names = people.where(F.col("person").isNotNull()).groupBy("name", "gender").agg(F.count(F.lit(1)).cast("double").alias("n"))
    shorter = F.transform(
        F.sequence(F.lit(1), F.length("name")),
        lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring(F.col("name"), i + 1, F.length("name"))),
    )
    lacking = names.where(F.length("name") > 0).select(
        F.explode(F.array_distinct(shorter)).alias("name"), "gender", F.col("n").alias("longer")
    )
    misspelt = lacking.join(names, ["name", "gender"]).agg(F.sum(F.col("n") * F.col("longer"))).first()[0] or 0.0
    size = people.count()
    pairs = size * (size - 1) // 2
    near = {"person": misspelt, "birthdate": sum(agreeing.get(p, 0) for p in DATE_PARTS) - 3 * agreeing.get("birthdate", 0)}
    shares = {}
    for trait in COMPARED:
        # Half a pair more, so that an agreement never seen by chance is rare and not impossible.
        same, close = ((x + 0.5) / (pairs + 1) for x in (agreeing.get(trait, 0), near.get(trait, 0)))
        shares[trait] = {SAME: same, NEAR: close, OTHER: max(1 - same - close, 1e-9), UNKNOWN: 1.0}
    return pairs, shares


def _agreement(trait: str) -> Column:
    a, b = F.col(f"a.{trait}"), F.col(f"b.{trait}")
    if trait == "person":
        one_letter = (F.abs(F.length("a.name") - F.length("b.name")) == 1) & (F.levenshtein("a.name", "b.name", 1) == 1)
        near = (F.col("a.gender") == F.col("b.gender")) & one_letter
    elif trait == "birthdate":
        near = reduce(Column.__or__, [F.col(f"a.{p}") == F.col(f"b.{p}") for p in DATE_PARTS])
    else:
        near = F.lit(False)
    level = F.when(a == b, SAME).when(near, NEAR).otherwise(OTHER)
    return F.when(a.isNull() | b.isNull(), UNKNOWN).otherwise(level).alias(trait)


def _probabilities(
    seen: dict[tuple[int, ...], int], pairs: int, chance: dict[str, dict[int, float]], rounds: int
) -> dict[tuple[int, ...], float]:
    """For every pattern of agreement, the probability that it is one person, by expectation-maximisation."""
    alike = {t: {SAME: 0.6, NEAR: 0.2, OTHER: 0.2, UNKNOWN: 1.0} for t in COMPARED}
    share = min(0.5, sum(seen.values()) / pairs / 2)
    likelihood = lambda rates, pattern: reduce(mul, (rates[t][level] for t, level in zip(COMPARED, pattern)))
    for _ in range(rounds):
        odds = {p: (share * likelihood(alike, p), (1 - share) * likelihood(chance, p)) for p in seen}
        found = {p: one / (one + two) for p, (one, two) in odds.items()}
        linked = {p: n * found[p] for p, n in seen.items()}
        share = min(0.5, max(sum(linked.values()), 0.5) / pairs)
        for i, trait in enumerate(COMPARED):
            at = {level: 0.1 + sum(n for p, n in linked.items() if p[i] == level) for level in (SAME, NEAR, OTHER)}
            alike[trait] = {level: n / sum(at.values()) for level, n in at.items()} | {UNKNOWN: 1.0}
    return found


def linked_customers(raw: DataFrame, least: float = 0.5, rounds: int = 50) -> DataFrame:
    """Pairs of raw customer rows that are probably one person, with that probability.

    Pairs are formed only within blocks that agree in two or three columns, by a
    join that Spark splits when a block is large. Only the counts of the
    patterns of agreement, at most a few hundred, reach the driver.
    """
    people = write_intermediate(_described(raw), "registrations")
    keys = F.array(*[
        F.when(reduce(Column.__and__, [F.col(c).isNotNull() for c in block]), F.to_json(F.struct(F.lit(i).alias("block"), *block)))
        for i, block in enumerate(BLOCKS)
    ])
    keyed = people.withColumn("key", F.explode(F.array_compact(keys)))
    compared = write_intermediate(
        keyed.alias("a").join(keyed.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id")))
        .select(F.col("a.id").alias("first_id"), F.col("b.id").alias("second_id"), *map(_agreement, COMPARED)).distinct(),
        "compared-registrations",
    )
    seen = {tuple(r)[:-1]: r[-1] for r in compared.groupBy(*COMPARED).count().collect()}
    found = _probabilities(seen, *_chance(people), rounds) if seen else {}
    weights = people.sparkSession.createDataFrame(
        [(*pattern, p) for pattern, p in found.items() if p >= least],
        ", ".join(chain((f"{t} int" for t in COMPARED), ["probability double"])),
    )
    return (
        compared.join(F.broadcast(weights), COMPARED)
        .groupBy("first_id", "second_id").agg(F.max("probability").alias("probability"))
    )
