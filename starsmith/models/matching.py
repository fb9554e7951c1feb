"""Duplicate customer detection using probabilistic record linkage.

Implements the Fellegi-Sunter model (1969) with Winkler's value-specific weights: each field of a
pair is weighted by the likelihood ratio of its comparison outcome for matches versus non-matches.
The non-match (u) probabilities come from random pairs and value frequencies, so agreement on a
common name or a placeholder birth date carries little weight. The match (m) probabilities and the
duplicate rate are estimated without labels by expectation-maximisation.

Customers with identical values share one profile. Profiles are compared pairwise if they agree on
any of several blocking keys. Large blocks are split into tiles, and compared pairs are aggregated
or filtered in the partition that generates them, so they are never shuffled.
"""

import math
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.functions.columns import any_null
from starsmith.functions.text import UNKNOWN, fold
from starsmith.models.records import StoredParameters
from starsmith.operators.joins import balanced_join
from starsmith.operators.profiling import unpivot_columns, group_counts
from starsmith.plans.gold import DIM_CUSTOMERS
from starsmith.plans.layers import DEFAULT_LOAD_TIME, Layers
from starsmith.plans.warehouse import MODELS, Warehouse
from starsmith.session import shuffle_partitions
from starsmith.sources.staging import stage

NAME_FIELDS = ["first_name", "last_name"]
MATCH_FIELDS = [*NAME_FIELDS, "birthdate", "country", "gender"]
COMPARISON_LEVELS = ["unknown", "different", "similar", "equal"]
MAX_EDIT_DISTANCE = 2
TILE_PROFILES = 500
EM_STEPS = 100
# Up to this many customers in a block may be one person; more indicate correlated field values.
OWN_REGISTRATIONS = 4

_UNKNOWN, _DIFFERENT, _SIMILAR, _EQUAL = range(len(COMPARISON_LEVELS))


def build_person_profiles(customers: DataFrame, n_customers: int) -> DataFrame:
    """Return one row per customer_id, with a hash of all its match fields as `profile`.

    Each field is an array of the customer's distinct known values, normalized and paired with
    their rarity: the negative log of the fraction of customers who have that value.
    """
    normalized_df = customers.withColumns(
        {field: fold(F.col(field).cast("string")) for field in MATCH_FIELDS}
    )
    unpivoted_df = unpivot_columns(normalized_df, MATCH_FIELDS, keep=["customer_id"])
    known_df = stage(
        unpivoted_df.where(~F.col("value").isin("", UNKNOWN.upper())).distinct()
    )
    join_keys = ["column_name", "value"]
    value_with_rarity = F.struct(
        F.round(F.log(n_customers / F.col("row_count")), 9).alias("rarity"), "value"
    )
    value_lists = (
        F.collect_list(F.when(F.col("column_name") == field, value_with_rarity))
        for field in MATCH_FIELDS
    )
    return (
        balanced_join(known_df, stage(group_counts(known_df, join_keys)), join_keys)
        .groupBy("customer_id")
        .agg(
            *(
                F.sort_array(values).alias(field)
                for values, field in zip(value_lists, MATCH_FIELDS)
            )
        )
        .withColumn("profile", F.unhex(F.md5(F.to_json(F.struct(*MATCH_FIELDS)))))
    )


def _blocks(profiles_df: DataFrame, n_customers: int) -> DataFrame:
    """Return each profile's `blocks`, each with its blocking key, chunk count and `excess`.

    The excess is the log of how much more often a block's values co-occur than expected under
    independence, as with a placeholder name that always has a placeholder birth date.
    """
    exploded_df = profiles_df
    for field in [*NAME_FIELDS, "birthdate", "country"]:
        exploded_df = exploded_df.withColumn(field, F.explode_outer(field))
    first_name, last_name, birthdate, country = map(
        F.col, [*NAME_FIELDS, "birthdate", "country"]
    )
    blocking_rules = [
        ([first_name, birthdate], []),
        ([last_name, birthdate], []),
        ([first_name, last_name], []),
        ([first_name, country], [last_name]),
        ([last_name, country], [first_name]),
    ]

    def build_blocking_key(
        rule_id: int, exact_cols: list[Column], phonetic_cols: list[Column]
    ) -> Column:
        parts = [col["value"] for col in exact_cols] + [
            F.soundex(c["value"]) for c in phonetic_cols
        ]
        key = F.when(~any_null(parts), F.xxhash64(F.lit(rule_id), *parts))
        return F.struct(
            key.alias("key"), sum(col["rarity"] for col in exact_cols).alias("rarity")
        )

    keys = F.inline(
        F.array(
            *(build_blocking_key(i, *rule) for i, rule in enumerate(blocking_rules))
        )
    )
    members_df = stage(
        exploded_df.select("profile", "customers", keys).dropna().distinct()
    )
    block_size = F.sum("customers")
    n_non_matches = F.when(
        block_size > OWN_REGISTRATIONS, block_size - OWN_REGISTRATIONS
    )
    blocks_df = members_df.groupBy("key").agg(
        F.ceil(F.count("*") / TILE_PROFILES).cast("int").alias("chunks"),
        F.greatest(
            F.log(n_non_matches / n_customers) + F.max("rarity"), F.lit(0.0)
        ).alias("excess"),
        block_size.alias("size"),
    )
    return (
        balanced_join(members_df, stage(blocks_df.where("size > 1")), ["key"])
        .groupBy("profile")
        .agg(F.collect_set(F.struct("key", "chunks", "excess")).alias("blocks"))
    )


def generate_candidate_pairs(customers: DataFrame, n_customers: int) -> DataFrame:
    """Return each pair of profiles that share a block exactly once, as the structs `a` and `b`.

    A profile with multiple customers is also paired with itself. `pairs` is the number of
    customer pairs a row represents, and `rarity` is the negative log probability that an
    unrelated customer has the values that the two profiles share.
    """
    profiles_df = stage(
        group_counts(customers, ["profile", *MATCH_FIELDS], name="customers")
    )
    blocked_df = stage(profiles_df.join(_blocks(profiles_df, n_customers), "profile"))
    members_df = blocked_df.select(
        F.struct(*blocked_df.columns).alias("member"), F.inline("blocks")
    )
    tile_keys = ["key", "chunk_a", "chunk_b"]
    n_partitions = shuffle_partitions(customers.sparkSession)

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return members_df.select(
            "key",
            F.col("member").alias(side),
            F.pmod(F.hash("member.profile"), "chunks").alias(f"chunk_{side}"),
            F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias(
                f"chunk_{other_side}"
            ),
        ).repartition(n_partitions, *tile_keys)

    a, b = F.col("a"), F.col("b")
    shared_blocks = F.array_intersect(a["blocks"], b["blocks"])
    shared_rarities = (
        F.array_max(F.array_intersect(a[field], b[field])["rarity"])
        for field in MATCH_FIELDS
    )
    self_pair_factor = F.when(a["profile"] == b["profile"], (a["customers"] - 1) / 2)
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), tile_keys)
        .where(
            (a["profile"] <= b["profile"])
            & (F.col("key") == F.array_min(shared_blocks["key"]))
        )
        .select(
            "a",
            "b",
            (a["customers"] * self_pair_factor.otherwise(b["customers"])).alias(
                "pairs"
            ),
            (
                sum(map(F.zeroifnull, shared_rarities))
                - F.array_max(shared_blocks["excess"])
            ).alias("rarity"),
        )
        .where(F.col("pairs") > 0)
    )


def _sample_random_pairs(customers: DataFrame, n_customers: int) -> DataFrame:
    """Sample about one random pair per three customers by pairing ids in the same hash bucket."""
    record = F.struct("customer_id", *MATCH_FIELDS)
    pairs_df = customers.groupBy(
        F.pmod(F.xxhash64("customer_id"), max(n_customers // 2, 1))
    ).agg(F.min(record).alias("a"), F.max(record).alias("b"), F.lit(1.0).alias("pairs"))
    return pairs_df.where("a.customer_id < b.customer_id")


def _compare_fields(pairs_df: DataFrame) -> DataFrame:
    """Add `outcomes`, one `COMPARISON_LEVELS` index per field. Any shared value counts as equal."""

    def compare_field(field: str) -> Column:
        a, b = (F.col(side)[field]["value"] for side in "ab")
        is_unknown = (F.size(a) == 0) | (F.size(b) == 0)
        level = F.when(is_unknown, _UNKNOWN).when(F.arrays_overlap(a, b), _EQUAL)
        if field in NAME_FIELDS:  # A customer has only one value per name field.
            edit_distance = F.levenshtein(F.get(a, 0), F.get(b, 0), MAX_EDIT_DISTANCE)
            level = level.when(
                (edit_distance > 0) & (edit_distance * 3 <= _max_length(a, b)), _SIMILAR
            )
        return level.otherwise(_DIFFERENT)

    return pairs_df.withColumn("outcomes", F.array(*map(compare_field, MATCH_FIELDS)))


def _max_length(a: Column, b: Column) -> Column:
    return F.greatest(F.length(F.get(a, 0)), F.length(F.get(b, 0)))


def _estimate_level_probabilities(
    outcomes: np.ndarray, pair_counts: np.ndarray
) -> np.ndarray:
    """Estimate smoothed level probabilities per field from the weighted pairs with known values."""
    counts = (
        np.array(
            [
                np.bincount(field, pair_counts, len(COMPARISON_LEVELS))
                for field in outcomes.T
            ]
        )
        + 0.5
    )
    probabilities = counts / counts[:, _DIFFERENT:].sum(axis=1, keepdims=True)
    probabilities[:, _UNKNOWN] = 1.0
    return probabilities


def _count_comparison_patterns(
    compared_df: DataFrame, rarity: Column
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the distinct outcomes and rarities with their pair counts; a few thousand at most."""
    rows = compared_df.groupBy("outcomes", rarity).sum("pairs").collect()
    patterns = np.array(sorted([*row[0], row[1], row[2]] for row in rows)).reshape(
        -1, len(MATCH_FIELDS) + 2
    )
    return patterns[:, :-2].astype(int), patterns[:, -2], patterns[:, -1]


@dataclass(frozen=True)
class MatchModel(StoredParameters):
    """Models a pair's match log-odds as the sum of `prior`, its rarity and one weight per field."""

    SCHEMA = "prior double, weights array<array<double>>"

    prior: float
    weights: list[list[float]]

    @classmethod
    def fit(
        cls, candidates_df: DataFrame, random_pairs_df: DataFrame, n_customers: int
    ) -> "MatchModel":
        """Fit the model to compared pairs with EM, treating non-candidate pairs as non-matches."""
        outcomes, rarity, pair_counts = _count_comparison_patterns(
            candidates_df, F.round("rarity", 1)
        )
        random_outcomes, _, random_counts = _count_comparison_patterns(
            random_pairs_df, F.lit(0.0)
        )
        u_probabilities = _estimate_level_probabilities(random_outcomes, random_counts)
        u_probabilities[:, _EQUAL] = (
            1.0  # The rarity already accounts for equal values.
        )

        total_pairs = n_customers * (n_customers - 1) / 2 + 1
        expected_matches = pair_counts / 2
        for _ in range(EM_STEPS):
            prior = math.log((expected_matches.sum() + 0.5) / total_pairs)
            weights = np.log(
                _estimate_level_probabilities(outcomes, expected_matches)
                / u_probabilities
            )
            log_odds = (
                prior + rarity + weights[range(len(MATCH_FIELDS)), outcomes].sum(axis=1)
            )
            expected_matches = pair_counts / (1 + np.exp(-log_odds))
        return cls(prior, weights.tolist())

    def probability(self) -> Column:
        """Return the match probability of a compared pair."""
        field_weights = (
            F.lit(weights)[F.col("outcomes")[i]]
            for i, weights in enumerate(self.weights)
        )
        return 1 / (1 + F.exp(-sum(field_weights, F.col("rarity") + self.prior)))


def learn_customer_matches(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_time: datetime = DEFAULT_LOAD_TIME,
    min_probability: float = 0.1,
) -> DataFrame:
    """Find likely duplicate customers, including those with a misspelt or changed name.

    Returns one row per pair for manual review, with the lower id first, both normalized names,
    each field's comparison level (`<field>_match`) and the estimated match_probability.
    """
    layers = Layers(spark, source, load_time)
    customers_df = stage(
        layers.dimension(DIM_CUSTOMERS, ["customer_id", *MATCH_FIELDS])
    )
    n_customers = customers_df.select("customer_id").distinct().count()
    profiles_df = stage(build_person_profiles(customers_df, n_customers))
    candidates_df = _compare_fields(generate_candidate_pairs(profiles_df, n_customers))
    model = MatchModel.fit(
        candidates_df,
        _compare_fields(_sample_random_pairs(profiles_df, n_customers)),
        n_customers,
    )
    model.save(Warehouse(spark, target).table(MODELS, "customer_matches"))

    probability = model.probability().alias("match_probability")
    other_profile = F.col("b.profile").alias("other")
    scored_df = candidates_df.select(
        "a.profile", other_profile, "outcomes", probability
    )
    matches_df = stage(scored_df.where(F.col("match_probability") >= min_probability))
    name_cols = (F.get(F.col(name)["value"], 0).alias(name) for name in NAME_FIELDS)
    names_df = profiles_df.select("profile", F.struct("customer_id", *name_cols))
    for join_key, customer_col in [("profile", "one"), ("other", "another")]:
        matches_df = balanced_join(
            matches_df, names_df.toDF(join_key, customer_col), [join_key]
        )

    sides = {"a": F.least("one", "another"), "b": F.greatest("one", "another")}
    return matches_df.where("profile != other OR one < another").select(
        *(
            sides[side][col].alias(f"{col}_{side}")
            for col in ["customer_id", *NAME_FIELDS]
            for side in sides
        ),
        *(
            F.lit(COMPARISON_LEVELS)[F.col("outcomes")[i]].alias(f"{field}_match")
            for i, field in enumerate(MATCH_FIELDS)
        ),
        "match_probability",
    )
