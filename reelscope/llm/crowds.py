"""Finer blocking keys for dissimilar shingle sets that share hot prefix keys, such as templated pages.

These sets have no rare shingles, so only combinations of common ones distinguish them. A *crowd* is a group of
similarly sized sets connected by hot keys. A *passage* is a group of shingles that occur in exactly the same sets
of a crowd. Similar sets differ in few shingles, say r units. Each passage is assigned to one partition per whole
unit of its weight, along with a b-bit vector. With more than r / b partitions, two similar sets differ in fewer
than b passages in some partition. Some nonzero mask is then orthogonal to all of those vectors, so it selects
the same passages in both sets (Pagh, "Locality-sensitive Hashing without False Negatives", 2016).

One key per partition and mask therefore gives no false negatives. More bits mean more keys per set and fewer sets
per key. Each crowd is sampled to pick the cheapest plan or keep its prefix keys; this affects cost, never results.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelscope.llm.arrays import mix64, lengths_to_offsets, offsets_to_parent_indices
from reelscope.llm.shingle_sets import unpack_uint64
from reelscope.operators.graph import connected_components
from reelscope.operators.joins import join_summary, union_all
from reelscope.operators.keyset import KeySet
from reelscope.sources.scratch import materialize

_SAMPLE_SIZE = 128
_PARTNERS_PER_SET = 8
_MAX_BITS = 10
_KEYS_PER_BATCH = 2**20

_SET_COLUMNS = ("band", "root", "size", "shared", "signature")
_MEMBER_COLUMNS = ("key", "set_id", "reach", *_SET_COLUMNS)
_PLAN_SCHEMA = pa.schema(dict.fromkeys(("crowd", "unit", "parts", "bits"), pa.int64()))


def _assign_size_buckets(hot_members: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to the `crowd` for its own size band and, if one exists, the crowd for the next band.

    Each row includes the crowd's number of `sets`, their `mean_cost` with prefix keys, and `distance`: the maximum
    number of shared shingles by which two sets can differ and still be similar.
    """
    key_aggs = (
        collect_list("key").alias("keys"),
        F.max("reach").alias("reach"),
        F.sum("cost").alias("cost"),
    )
    sets = materialize(
        hot_members.groupBy("set_id", *_SET_COLUMNS).agg(
            F.min("key").alias("node"), *key_aggs
        )
    )
    edges = (
        sets.selectExpr("node AS low", "explode(keys) AS high")
        .filter("low < high")
        .distinct()
    )
    assignments = (
        join_summary(
            sets.drop("keys"),
            connected_components(edges).toDF("node", "family"),
            "node",
            "left",
        )
        .selectExpr("*", "explode(array(band, band + 1)) AS upper_band")
        .withColumn("crowd", xxhash64(coalesce("family", "node"), "upper_band"))
    )
    numerator, denominator = threshold.as_integer_ratio()
    crowd_stats = assignments.groupBy("crowd").agg(
        count("*").alias("sets"),
        avg("cost").alias("mean_cost"),
        expr(
            f"greatest(2 * max(shared * {numerator + denominator} - size * {2 * numerator}) DIV {numerator + denominator}, 0) AS distance"
        ),
        expr("any(band = upper_band) AS inhabited"),
    )
    return materialize(
        join_summary(assignments, crowd_stats.filter("inhabited"), "crowd")
    )


def _unpack_arrays(packed: pa.Array) -> pa.Array:
    return pa.array(
        [unpack_uint64(value.as_py()).view(np.int64) for value in packed],
        pa.list_(pa.int64()),
    )


def _with_passages(assignments: DataFrame, shingles: DataFrame) -> DataFrame:
    """Add each set's `passages` as structs of minimum `shingle`, `weight` (shingle count) and `offset`.

    A crowd's common passages get cumulative offsets to balance the partitions; the rest get arbitrary offsets.
    Common passages number at most `_SAMPLE_SIZE` times the average per set, which bounds the window size.
    """
    candidate_shingles = KeySet.of(assignments.select("set_id")).candidates(shingles)
    crowd_sets = assignments.select("crowd", "sets", "set_id").join(
        candidate_shingles, "set_id"
    )
    crowd_sets = materialize(
        crowd_sets.withColumn(
            "shingles", arrow_udf(_unpack_arrays, "array<long>")("shingles")
        )
    )
    postings = crowd_sets.selectExpr(
        "crowd", "sets", "set_id", "explode(shingles) AS shingle"
    )
    is_common = (count("*") * _SAMPLE_SIZE > F.max("sets")).alias("common")
    window_spec = (
        "PARTITION BY crowd, IF(common, 0, shingle) ORDER BY weight DESC, shingle"
    )
    passages = (
        postings.groupBy("crowd", "shingle")
        .agg(bit_xor(xxhash64("set_id")).alias("holders"), is_common)
        .groupBy("crowd", "holders", "common")
        .agg(F.min("shingle").alias("shingle"), count("*").alias("weight"))
        .withColumn(
            "offset",
            expr(f"IF(common, sum(weight) OVER ({window_spec}) - weight, shingle)"),
        )
        .select("crowd", "shingle", "weight", "offset")
    )
    matched = KeySet.of(materialize(passages), ["crowd", "shingle"]).with_values(
        postings, "inner"
    )
    passages_by_set = matched.groupBy("crowd", "set_id").agg(
        expr("collect_list(struct(shingle, weight, offset)) AS passages")
    )
    return materialize(assignments.join(passages_by_set, ["crowd", "set_id"]))


def _passages_to_numpy(passages: pa.ListScalar) -> np.ndarray:
    return np.stack([field.to_numpy() for field in passages.values.flatten()])


def _differences(sample: pa.Table, weights: np.ndarray) -> tuple[np.ndarray, int]:
    """Return counts of differing passages by weight for each sampled pair of sets, and the number of pairs sampled.

    Sets with the same root are never compared, so those pairs produce no row.
    """
    roots = sample["root"].to_pylist()
    passages = [*map(_passages_to_numpy, sample["passages"])]
    histograms = []
    pairs = [
        (left, right)
        for left in range(len(sample))
        for right in range(max(left - _PARTNERS_PER_SET, 0), left)
    ]
    for left, right in pairs:
        if roots[left] != roots[right]:
            passage_ids, pair_weights, _ = np.concatenate(
                [passages[left], passages[right]], axis=1
            )
            _, indices, counts = np.unique(
                passage_ids, return_index=True, return_counts=True
            )
            histograms.append(
                np.bincount(
                    weights.searchsorted(pair_weights[indices[counts == 1]]),
                    minlength=len(weights),
                )
            )
    return np.reshape(histograms, (-1, len(weights))), max(len(pairs), 1)


def _select_cheapest_plan(sample: pa.Table, key_cost: float) -> pa.Table:
    """Return the plan with the lowest expected cost for a crowd, or an empty table if none beats its prefix keys."""
    crowd, num_sets, best_cost, distance = (
        sample[name][0].as_py() for name in ("crowd", "sets", "mean_cost", "distance")
    )
    weights = np.unique(
        np.concatenate(
            [row.values.field("weight").to_numpy() for row in sample["passages"]]
        )
    )
    (differences, num_pairs), plans = (
        _differences(sample.sort_by("set_id"), weights),
        [],
    )
    units = np.union1d(weights, [1, distance + 1])
    for bits in range(1, _MAX_BITS + 1):
        parts = distance // units // bits + 1
        num_masks = 2**bits - 1
        selection_prob = (
            np.minimum(weights[:, None] // units, parts)
            / parts
            * 2 ** (bits - 1)
            / num_masks
        )
        collision_prob = (
            np.exp(
                differences
                @ np.log(np.maximum(1 - selection_prob, np.finfo(float).tiny))
            ).sum(axis=0)
            / num_pairs
        )
        costs = parts * num_masks * (key_cost + num_sets * collision_prob)
        best_idx = np.argmin(costs)
        if costs[best_idx] < best_cost:
            best_cost = costs[best_idx]
            plans = [
                {
                    "crowd": crowd,
                    "unit": units[best_idx],
                    "parts": parts[best_idx],
                    "bits": bits,
                }
            ]
    return pa.Table.from_pylist(plans, _PLAN_SCHEMA)


@cache
def _generate_nonzero_vectors(bits: int) -> np.ndarray:
    """Return all nonzero bit vectors in pseudorandom order, so that a few consecutive ones span the space."""
    return (np.argsort(mix64(np.arange(1, 2**bits, dtype=np.uint64))) + 1).astype(
        np.uint16
    )


def generate_covering_keys(
    passages: np.ndarray, unit: int, parts: int, bits: int
) -> np.ndarray:
    """Generate one key per partition and mask from a set's passage ids, weights and offsets.

    Two sets share a key if their differing passages total fewer than `bits * parts` units, with each weight rounded
    down to whole units. Empty partitions also produce keys.
    """
    (passage_ids, weights, offsets), masks = passages, _generate_nonzero_vectors(bits)
    replica_offsets = lengths_to_offsets(np.minimum(weights // unit, parts))
    passage_idx = offsets_to_parent_indices(replica_offsets)
    vector_idx, part_idx = np.divmod(
        offsets[passage_idx] // unit
        + np.arange(len(passage_idx))
        - replica_offsets[passage_idx],
        parts,
    )
    keys = np.arange(parts * len(masks), dtype=np.uint64).reshape(parts, -1)
    hashes = mix64(passage_ids.astype(np.uint64))
    batch_size = _KEYS_PER_BATCH >> bits
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(passage_idx), batch_size)
    ):
        selected = (
            np.bitwise_count(masks[vector_idx[batch] % len(masks), None] & masks) & 1
        )
        np.add.at(keys, part_idx[batch], selected * hashes[passage_idx[batch], None])
    return keys.ravel().view(np.int64)


def _generate_key_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for passages, plans in batches:
        keys, key_count = [], 0
        for row, plan in enumerate(plans.to_pylist()):
            keys.append(
                generate_covering_keys(_passages_to_numpy(passages[row]), **plan)
            )
            key_count += len(keys[-1])
            if key_count >= _KEYS_PER_BATCH or row == len(plans) - 1:
                yield pa.array(keys, pa.list_(pa.int64()))
                keys, key_count = [], 0


def split_crowds(
    members: DataFrame, shingles: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame | None:
    """Replace hot keys in `members` with finer blocking keys, or return None if that would not reduce the cost.

    `members` has one row per prefix `key` and set. Each row is compared with the `probes` rows for the same key.
    A key is hot if it has more than `tile_size / 2` probe rows. Two similar sets still share a key after rekeying,
    with a `reach` no smaller than that of their first common prefix key.
    """
    # Approximate cost, in comparisons, of shuffling a member under one additional key.
    key_cost = tile_size / 16
    probe_counts = (
        members.filter("probes")
        .groupBy("key")
        .count()
        .filter(col("count") > tile_size / 2)
    )
    costs = materialize(
        probe_counts.select("key", (col("count") + key_cost).alias("cost"))
    )
    if costs.isEmpty():
        return None
    hot_keys = KeySet.of(costs, ["key"])
    assignments = _with_passages(
        _assign_size_buckets(hot_keys.with_values(members, "inner"), threshold),
        shingles,
    )
    samples = assignments.filter(
        pmod(xxhash64("set_id", "crowd"), "sets") < _SAMPLE_SIZE
    ).groupBy("crowd")
    plans = materialize(
        samples.applyInArrow(
            lambda sample: _select_cheapest_plan(sample, key_cost),
            from_arrow_schema(_PLAN_SCHEMA),
        )
    )
    if plans.isEmpty():
        return None
    plan_lookup = KeySet.of(plans, ["crowd"])
    unsplit = KeySet.of(
        materialize(plan_lookup.others(assignments).select("set_id"))
    ).matching(hot_keys.matching(members))
    keys = explode(
        arrow_udf(_generate_key_batches, "array<long>")(
            "passages", struct("unit", "parts", "bits")
        )
    )
    rekeyed = (
        plan_lookup.with_values(assignments, "inner")
        .withColumn("key", keys)
        .withColumn("key", xxhash64("crowd", "key"))
    )
    return materialize(
        union_all(
            df.select(*_MEMBER_COLUMNS)
            for df in (hot_keys.others(members), unsplit, rekeyed)
        )
    )
