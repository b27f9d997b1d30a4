"""Near-duplicate documents by SimHash, with covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint. To find all pairs that differ in at most
``radius`` bits, 2^(radius+1) - 1 structured masks are used: bit i has a
non-zero label of radius+1 bits, and mask v keeps the bits whose label has an
odd scalar product with v. Any ``radius`` labels leave a non-zero v that is
orthogonal to all of them, so whichever bits a pair differs in, some mask
hides them all and the pair meets in that mask's table. No link is missed.

Equal fingerprints are merged first. Within a table only fingerprints that
agree in all kept bits meet, and each such bucket yields a spanning forest of
its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import spread_join, stored, text_or_empty
from logsieve.operators.graph import connected_components

BITS = 64

#: A bucket with more fingerprints is divided by the bits its mask hides.
DENSE = 2_048


def fingerprint_of(text: str, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the text's word shingles; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = np.array([xxhash.xxh64_intdigest(joined, seed)], dtype="<u8")
    else:
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[:-shingle].tolist()]
        digest = xxhash.xxh64_intdigest
        hashes = np.array(
            [digest(joined[a:b], seed) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist())], dtype="<u8"
        )
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """SimHash as a long whose bits are the fingerprint's."""

    @F.pandas_udf("long")
    def simhash(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            values = np.array([fingerprint_of(t, shingle, seed) for t in texts], dtype=np.uint64)
            yield pd.Series(values.view(np.int64))

    return simhash(text)


def covering_masks(radius: int) -> list[int]:
    """Masks such that any ``radius`` bits are all hidden by at least one of them."""
    labels = [i % (2 ** (radius + 1) - 1) + 1 for i in range(BITS)]
    return [
        sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2)
        for v in range(1, 2 ** (radius + 1))
    ]


def forest(values: np.ndarray, radius: int, hidden: int) -> list[tuple[int, int]]:
    """Index pairs that connect exactly what links of at most ``radius`` bits connect.

    ``hidden`` are the bits in which the values may differ. A dense bucket is
    divided into radius+1 groups of those bits: a link leaves one group
    untouched, so it is found among the values that agree in that group.
    """
    bits = [i for i in range(BITS) if hidden >> i & 1]
    if len(values) > DENSE and len(bits) > radius:
        found = []
        for k in range(radius + 1):
            kept = sum(1 << i for i in bits[k :: radius + 1])
            keys = values & np.uint64(kept)
            order = np.argsort(keys, kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
                if len(group) > 1:
                    found += [(group[a], group[b]) for a, b in forest(values[group], radius, hidden & ~kept)]
        return found
    links, left = [], np.arange(len(values))
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = np.bitwise_count(values[left] ^ values[at]) <= radius
            links += [(at, b) for b in left[near]]
            frontier += left[near].tolist()
            left = left[~near]
    return links


def _bucket_links(radius: int):
    """Links within each (mask, key), read from partitions sorted by both."""
    masks = covering_masks(radius)
    empty = pa.array([], pa.int64())

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] = []

        def found(columns: list[np.ndarray]) -> pa.RecordBatch:
            mask, key, value = columns
            cuts = np.flatnonzero((np.diff(mask) != 0) | (np.diff(key) != 0)) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(mask)]
            values = value.view(np.uint64)
            two = starts[ends - starts == 2]
            two = two[np.bitwise_count(values[two] ^ values[two + 1]) <= radius]
            a, b = [value[two]], [value[two + 1]]
            for s, e in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
                pairs = forest(values[s:e], radius, ~masks[mask[s]] & (2**BITS - 1))
                if pairs:
                    i, j = np.array(pairs).T
                    a.append(value[s:e][i])
                    b.append(value[s:e][j])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["src", "dst"])

        for batch in batches:
            now = [np.asarray(c) for c in batch.columns]
            if rest:
                now = [np.concatenate(x) for x in zip(rest, now)]
            # The last bucket may go on in the next batch.
            same = (now[0] == now[0][-1]) & (now[1] == now[1][-1])
            cut = len(same) if not same.any() else int(np.argmax(same))
            if cut:
                yield found([x[:cut] for x in now])
            rest = [x[cut:] for x in now]
        if rest and len(rest[0]):
            yield found(rest)
        else:
            yield pa.RecordBatch.from_arrays([empty, empty], ["src", "dst"])

    return links


def link_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """(src, dst) links that join distinct ``fingerprint`` values within the radius."""
    masks = F.array(*[F.lit(m - 2**BITS if m >> (BITS - 1) else m).cast("long") for m in covering_masks(radius)])
    tables = prints.select("fingerprint", F.posexplode(masks).alias("mask", "bits")).select(
        "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("key"), "fingerprint"
    )
    return (
        tables.repartition("mask", "key")
        .sortWithinPartitions("mask", "key")
        .mapInArrow(_bucket_links(radius), "src long, dst long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, radius: int = 3, shingle: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: key, fingerprint (long) and component_id.

    ``component_id`` is the smallest key reachable through links of at most
    ``radius`` differing bits. A NULL text counts as empty; texts without
    words share fingerprint 0 and are linked like any others. Rows without a
    key link their neighbours too; a group of such rows alone has no
    ``component_id``. Rows that repeat a key each follow their own text.
    """
    prints = stored(docs.select(F.col(key), fingerprint(text_or_empty(text), shingle).alias("fingerprint")), "simhash")
    classes = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "simhash-classes")
    both_ways = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    edges = stored(link_fingerprints(classes, radius).select(F.inline(both_ways)), "simhash-links")
    linked = connected_components(edges.select(F.col("src").alias("node")).distinct(), edges)
    # Groups are found among fingerprints and named after their smallest key.
    members = classes.join(linked, on=classes["fingerprint"] == linked["node"], how="left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")
    )
    names = members.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = spread_join(members, names, "label", by="fingerprint").select("fingerprint", "component_id")
    return spread_join(prints, groups, "fingerprint", by=key).select(key, "fingerprint", "component_id")
