"""Documents that share most of their five-word shingles, grouped without comparing all pairs.

Each document keeps the smallest hashes of its shingles under one hash function (a bottom-k sketch).
Inverted lists of the kept hashes propose pairs, the sketch of a pair's union estimates how similar it
is, and pairs that may be similar are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertrace.llm.encoding import grouped
from ledgertrace.llm.words import HASHED_BYTES, mixed, shingles
from ledgertrace.operators.components import connected_components
from ledgertrace.session import materialize

SKETCH = 64
# Of a union's SKETCH smallest hashes a similar pair shares 48 on average; fewer than these have a chance below 1e-6.
LEAST_SHARED = 30
SHINGLE_WORDS = 5
# Documents are linked if 100 * intersection >= SIMILAR * union.
SIMILAR = 75
# 64-bit words of a document's parity sketch.
PARITY_WORDS = 8


def parity(hashes: np.ndarray) -> np.ndarray:
    """A bit array in which each hash has flipped one bit.

    Two sets' arrays differ in at most as many bits as the sets differ in elements, so they can rule out
    that sets are similar, without ever being wrong.
    """
    flips = np.bincount((mixed(hashes.view(np.uint64)) >> np.uint64(55)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _parity_allows(a: str, b: str, n: str, m: str) -> Column:
    """Whether sets of ``n`` and ``m`` elements may be similar: their difference is at most (n + m) / 7."""
    differing = sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(PARITY_WORDS)), F.lit(0))
    return differing * (100 + SIMILAR) <= (F.col(n) + F.col(m)) * (100 - SIMILAR)


def _sets(docs: DataFrame, whole: bool) -> DataFrame:
    """Per document: doc_id, n (distinct shingles) and hashes: the whole set, or the sketch and a digest."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in grouped(batch["text"], HASHED_BYTES):
                found, bounds = shingles(batch["text"].slice(first, last - first), SHINGLE_WORDS)
                sets = [np.unique(found[a:b].view(np.int64)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                kept = sets if whole else [s[:SKETCH] for s in sets]
                offsets = np.append(0, np.cumsum([len(s) for s in kept])).astype(np.int32)
                digests = [[int(mixed(s.view(np.uint64) ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for s in sets] if not whole else [0] * len(sets) for salt in (1, 2)]
                yield pa.record_batch(
                    [
                        batch["doc_id"].slice(first, last - first).cast(pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(kept), pa.int64())),
                        *(pa.array(d, pa.int64()) for d in digests),
                        pa.array([None if whole else parity(s) for s in sets], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n", "hashes", "digest", "digest2", "parity"],
                )

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, n long, hashes array<long>, digest long, digest2 long, parity array<long>")


def _alike(n: Column, m: Column, shared: Column) -> Column:
    return 100 * shared >= SIMILAR * (n + m - shared)


def _least_shared(n: Column) -> Column:
    """How many kept hashes a document of n shingles surely shares with any that is similar to it.

    Up to 48 shingles, all sets that can be similar are kept whole and the bound is exact.
    """
    return F.when(n <= 48, F.ceil(n * SIMILAR / 100)).otherwise(F.floor(F.least(n, F.lit(SKETCH)) * LEAST_SHARED / SKETCH))


def _verified(pairs: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) that are similar on their full sets."""

    def with_both(pairs: DataFrame, of: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(of.select(F.col("doc_id").alias(side), F.col("hashes").alias(f"{side}_set")), side)
        return pairs

    union = F.slice(F.array_sort(F.array_union("a_set", "b_set")), 1, SKETCH)
    shared = F.size(F.array_intersect(union, F.array_intersect("a_set", "b_set")))
    likely = materialize(with_both(pairs, sketches).where(shared * SKETCH >= LEAST_SHARED * F.size(union)).select("a", "b"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return materialize(with_both(likely, sets).where(_alike(F.size("a_set"), F.size("b_set"), shared)).select("a", "b"))


def _sharing_rare_shingles(docs: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of ``docs`` (doc_id, component, hashes, parity) that may be similar, of different components.

    With shingles ordered from the rarest on, similar sets of n and m >= n elements share one of the first
    n - 6n/7 + 1 of the smaller and the first m - 3m/4 + 1 of the larger.  So neither the text of a template
    nor what edited copies have in common brings documents together that differ enough in the rest.  In each
    list of a shingle, members of the largest component only meet those of others.
    """
    docs = materialize(docs.withColumn("n", F.size("hashes")))
    shingle = docs.select("doc_id", "n", F.explode("hashes").alias("hash"))
    common = shingle.groupBy("hash").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    ranked = shingle.join(common, "hash").groupBy("doc_id", "n").agg(F.array_sort(F.collect_list(F.struct("df", "hash"))).alias("shared"))
    # Shingles that no other document has come first and are left out here.
    alone = F.col("n") - F.size("shared")
    n = F.col("n")
    as_larger = n - F.ceil(n * SIMILAR / 100) + 1 - alone
    as_smaller = n - F.ceil(n * 2 * SIMILAR / (100 + SIMILAR)) + 1 - alone
    rare = ranked.where(as_larger > 0).select("doc_id", as_smaller.alias("few"), F.posexplode(F.slice("shared", F.lit(1), as_larger.cast("int"))).alias("place", "key"))
    keys = materialize(rare.select("doc_id", F.col("key.hash").alias("hash"), (F.col("place") < F.col("few")).alias("early")).join(docs.select("doc_id", "component", "n"), "doc_id"))

    sizes = keys.groupBy("hash", "component").agg(F.count(F.lit(1)).alias("size")).groupBy("hash")
    mixed_lists = materialize(sizes.agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1").select("hash", "largest"))
    members = materialize(keys.join(mixed_lists, "hash").join(docs.select("doc_id", "parity"), "doc_id"))
    others = members.where("component != largest").select(
        "hash", F.col("doc_id").alias("x"), F.col("n").alias("m"), F.col("component").alias("other"), F.col("early").alias("other_early"), F.col("parity").alias("other_parity")
    )
    met = members.join(others, "hash").where("component != other and (component = largest or doc_id < x)")
    met = met.where("if(n < m, early, if(n > m, other_early, early and other_early))").where(F.least("n", "m") * 100 >= F.greatest("n", "m") * SIMILAR)
    return met.where(_parity_allows("parity", "other_parity", "n", "m")).select(F.least("doc_id", "x").alias("a"), F.greatest("doc_id", "x").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that are linked by near copies.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  A document's
    set holds its distinct five-word shingles; one with fewer words has all of them as one shingle, and
    one without words (or a null text) has none and is linked with nothing.  Two documents are linked if
    their sets have a Jaccard similarity of 0.75 or more.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links) and kept (whether that is its own).  Rows that share a doc_id are grouped by their own texts.

    Documents with equal sets are represented by one.  Of each list, members are first compared with its
    smallest; only documents that this leaves in different groups are compared after that, if they also
    share rare shingles of their whole sets, so a large group of copies costs a comparison per copy.  Lists of hashes that many documents share are only used for
    documents that have too few rarer ones, as no similar pair shares only common hashes.  A parity sketch
    keeps pairs that can't be similar from leaving the join.
    """
    everything = materialize(_sets(docs, whole=False))
    same = ["n", "digest", "digest2"]
    classes = materialize(everything.where("n > 0").groupBy(same).agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies")))
    first = materialize(everything.join(classes.select("rep", *same), [F.col("doc_id") == F.col("rep"), *(everything[c] == classes[c] for c in same)], "left_semi").select("doc_id", "n", "hashes", "parity"))

    kept = first.select("doc_id", "n", F.explode("hashes").alias("hash"))
    common = kept.groupBy("hash").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    shared = kept.join(common, "hash").groupBy("doc_id", "n").agg(F.array_sort(F.collect_list(F.struct("df", "hash"))).alias("shared"))
    spare = F.size("shared") - _least_shared(F.col("n")) + 1
    keys = shared.where(spare > 0).select("doc_id", "n", F.explode(F.slice("shared", F.lit(1), spare.cast("int"))).alias("key")).select("doc_id", "n", "key.hash")
    keys = materialize(keys)

    lists = materialize(keys.groupBy("hash").agg(F.min(F.struct("doc_id", "n")).alias("pivot"), F.count(F.lit(1)).alias("size")).where("size > 1").select("hash", "pivot"))
    keys = materialize(keys.join(lists, "hash"))
    fits = F.least("n", "m") * 100 >= F.greatest("n", "m") * SIMILAR
    stars = keys.select(F.col("pivot.doc_id").alias("a"), F.col("doc_id").alias("b"), "n", F.col("pivot.n").alias("m")).where("a < b").where(fits)
    texts = docs.select("doc_id", "text").join(keys.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = materialize(_sets(texts, whole=True).select("doc_id", "hashes"))
    links = _verified(stars.select("a", "b").distinct(), first, sets)
    groups = materialize(links.groupBy(F.col("b").alias("doc_id")).agg(F.min("a").alias("component")))

    # Documents that share a list but no group yet meet again where they share rare shingles.
    placed = materialize(keys.select("hash", "doc_id").join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
    apart = placed.groupBy("hash").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("hash")
    open_docs = materialize(placed.join(apart, "hash", "left_semi").select("doc_id", "component").distinct())
    met = _sharing_rare_shingles(sets.join(open_docs, "doc_id").join(first.select("doc_id", "parity"), "doc_id"))
    met = met.join(stars.select("a", "b"), ["a", "b"], "left_anti")
    more = _verified(materialize(met), first, sets)
    groups = materialize(connected_components(links.unionByName(more)))

    of_class = classes.join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(*same, F.coalesce("component", "rep").alias("component_id")).where("component_id is not null")
    placed = everything.select("doc_id", *same).join(materialize(of_class), same, "left")
    component = F.coalesce("component_id", "doc_id")
    return placed.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
