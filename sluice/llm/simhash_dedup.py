"""Find near-copies: documents whose 64-bit SimHash fingerprints differ in a few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import IN_WORD, documents, packed, slabs, stage, unpacked, word_spans
from sluice.llm.components import connected_components

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[9:14] = 32

PIECE = 1 << 17  # shingles hashed at a time


def fingerprints(texts: pa.Array, width: int = 3) -> np.ndarray:
    """The SimHash of each text over shingles of ``width`` words, as unsigned 64-bit numbers.

    A bit is set if more than half of the shingles' XXH64 values (seed 42) have it.
    A text with fewer words is one shingle; one without words gets zero.
    """
    out = [np.zeros(0, np.uint64)]
    for _, rows, data, ends in slabs(texts):
        starts, stops, first = word_spans(data, ends)
        words = np.diff(first)
        last = np.repeat(first[1:], words) - 1
        # Only one white-space byte stays behind a word, so a shingle is one slice.
        keep = np.r_[IN_WORD[data], False]
        keep[stops] = True
        place = np.cumsum(keep) - 1
        text = _LOWER[data[keep[:-1]]].tobytes()
        at = np.arange(len(starts))
        heads = np.flatnonzero((at + width - 1 <= last) | (at == np.repeat(first[:-1], words)))
        tails = np.minimum(heads + width - 1, last[heads]) if len(heads) else heads
        begin, end = place[starts[heads]], place[stops[tails] - 1] + 1
        owner = np.repeat(np.arange(rows), words)[heads]
        votes, n = np.zeros((rows, 64), np.int64), np.bincount(owner, minlength=rows)
        for i in range(0, len(heads), PIECE):
            part = slice(i, i + PIECE)
            digest = xxhash.xxh64_intdigest
            h = np.fromiter(
                (digest(text[a:b], 42) for a, b in zip(begin[part].tolist(), end[part].tolist())), np.uint64
            )
            bits = np.unpackbits(h.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            who = owner[part]
            cuts = np.flatnonzero(np.r_[True, who[1:] != who[:-1]])
            votes[who[cuts]] += np.add.reduceat(bits, cuts, axis=0, dtype=np.int32)
        major = votes * 2 > n[:, None]
        out.append(np.packbits(major, axis=1, bitorder="little").view("<u8").ravel().astype(np.uint64))
    return np.concatenate(out)


def simhash(text: Column, width: int = 3) -> Column:
    """The fingerprint of ``text`` as a long."""

    @F.arrow_udf("long")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, width).view(np.int64))

    return column(text)


def block_masks(max_bits: int, free: int, mask: int = (1 << 64) - 1) -> list[int]:
    """Masks of which at least one covers only equal bits of any linked pair.

    The bits of ``mask`` are cut into ``max_bits + free`` blocks.  Differing bits
    touch ``max_bits`` of them at most, so ``free`` blocks are equal.
    """
    bits = [i for i in range(64) if mask >> i & 1]
    n = max_bits + free
    blocks = [sum(1 << b for b in bits[len(bits) * i // n : len(bits) * (i + 1) // n]) for i in range(n)]
    return [sum(chosen) for chosen in combinations(blocks, free)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _pivots(n: int) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(b"pivot", i) for i in range(n)], np.uint64)


def linked_in_groups(keys: np.ndarray, prints: np.ndarray, max_bits: int, n_pivots: int = 12) -> np.ndarray:
    """Links that join what belongs together among fingerprints with the same key (sorted).

    The distances to reference fingerprints are computed once.  Linked fingerprints
    can't differ by more than ``max_bits`` in any of them, which discards nearly all
    others before the bits themselves are compared.  Returns pairs (fingerprint,
    smallest fingerprint of its part), not all linked pairs.
    """
    table = np.bitwise_count(prints[None, :] ^ _pivots(n_pivots)[:, None]).astype(np.int8)
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    sizes = np.diff(cuts)
    out = []
    pairs = cuts[:-1][sizes == 2]
    if len(pairs):
        near = (np.abs(table[:, pairs] - table[:, pairs + 1]) <= max_bits).all(axis=0)
        pairs = pairs[near]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        out.append(np.stack([np.maximum(prints[pairs], prints[pairs + 1]), np.minimum(prints[pairs], prints[pairs + 1])], 1))
    for a, n in zip(cuts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        rest = np.arange(a, a + n)
        while len(rest):
            part, front = [rest[0]], [rest[0]]
            rest = rest[1:]
            while front and len(rest):
                x = front.pop()
                near = np.arange(len(rest))
                for row in table:
                    near = near[np.abs(row[rest[near]] - row[x]) <= max_bits]
                near = near[np.bitwise_count(prints[rest[near]] ^ prints[x]) <= max_bits]
                if len(near):
                    found = rest[near].tolist()
                    part += found
                    front += found
                    rest = np.delete(rest, near)
            if len(part) > 1:
                own = np.sort(prints[part])
                out.append(np.stack([own[1:], np.full(len(own) - 1, own[0])], 1))
    return np.concatenate(out) if out else np.zeros((0, 2), np.uint64)


def near_links(prints: DataFrame, max_bits: int = 3, large: int = 2048) -> DataFrame:
    """Links (a, b) whose connected parts are those of all pairs within ``max_bits`` bits.

    ``prints`` has distinct fingerprints in column ``print``.  They meet under each
    mask whose bits they share.  The members of a group with more than ``large`` meet
    again under finer masks; after that a group has 2**17 members at most, however
    many near-copies there are.
    """
    masks = block_masks(max_bits, 3)
    number = F.array(*[F.lit(_signed(m)) for m in masks])
    keyed = prints.select("print", F.posexplode(number).alias("m", "mask")).select(
        "print", "m", F.xxhash64("m", F.col("print").bitwiseAND(F.col("mask"))).alias("key")
    )
    crowded = stage(keyed.groupBy("key").count().filter(F.col("count") > large).select("key"), "crowded-keys")
    if not crowded.isEmpty():
        finer = F.array(*[F.array(*[F.lit(_signed(m | x)) for x in block_masks(max_bits, 3, ~m & (1 << 64) - 1)]) for m in masks])
        split = keyed.join(crowded, "key").select("print", F.explode(F.get(finer, F.col("m"))).alias("mask"))
        split = split.select("print", F.xxhash64("mask", F.col("print").bitwiseAND(F.col("mask"))).alias("key"))
        keyed = keyed.join(crowded, "key", "left_anti").select("print", "key").unionByName(split)

    def search(batches):
        """Batches arrive sorted by key; the last group of one may go on in the next."""
        held_k, held_p = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            k = np.concatenate([held_k, batch.column("key").to_numpy(zero_copy_only=False)])
            p = np.concatenate([held_p, batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)])
            done = int(np.searchsorted(k, k[-1])) if len(k) else 0
            held_k, held_p = k[done:], p[done:]
            if done:
                yield as_batch(linked_in_groups(k[:done], p[:done], max_bits))
        if len(held_k):
            yield as_batch(linked_in_groups(held_k, held_p, max_bits))

    def as_batch(links):
        links = np.unique(links, axis=0).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    met = keyed.select("key", "print").repartition("key").sortWithinPartitions("key")
    return met.mapInArrow(search, "a long, b long").distinct()


def mark_near_copies(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", width: int = 3, max_bits: int = 3, keep_text: bool = True
) -> DataFrame:
    """Add ``fingerprint`` (16 hexadecimal digits), ``component_id`` and ``component_key`` to every row.

    Documents belong together if a chain of fingerprints, each within ``max_bits``
    bits of the next, joins them; ``component_id`` is the smallest id among them.
    These columns replace input columns of the same name.  Null texts count as
    empty, and texts without words share fingerprint zero.  Rows without an id
    never name a component; its id is null only if all its rows lack one.
    ``component_key`` is never null, and each component has its own.

    Copies collapse into one fingerprint before anything is compared, and links are
    sought among distinct fingerprints only.
    """
    rest = docs if keep_text else docs.drop(text)
    rows = stage(
        docs.select(packed(rest), F.col(f"`{doc_id}`").alias("id"), simhash(F.col(f"`{text}`"), width).alias("print")),
        "fingerprints",
    )
    classes = stage(rows.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    parts = connected_components(near_links(classes.select("print"), max_bits))
    grouped = classes.join(parts, classes["print"] == parts["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    components = grouped.groupBy("root").agg(F.min("first").alias("component"))
    named = stage(grouped.join(components, "root").select("print", "component", "root"), "fingerprint-components")
    return rows.join(named, "print").select(
        *unpacked(
            rest.columns,
            {
                "fingerprint": F.lower(F.lpad(F.hex("print"), 16, "0")),
                "component_id": F.col("component"),
                "component_key": F.col("root"),
            },
        )
    )


def simhash_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint and the group of near-copies that it belongs to."""
    marked = mark_near_copies(documents(spark, tables_dir).select("doc_id", "text"), keep_text=False)
    return marked.drop("component_key")
