"""Byte-level BPE: texts to token ids and back."""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.common import Recent, documents, packed, slabs, unpacked

RANKS = "byte_bpe_multi_50k.tiktoken"
REMEMBERED = 200_000  # recent pieces whose ids a worker keeps
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

OTHER, LETTER, NUMBER, WHITE, LAST_WHITE = range(5)
# Letters and numbers assigned since Unicode 15.1, which the character data of older Pythons lack.
NEW_LETTERS = [(0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
               (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
               (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
               (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)]
NEW_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# What a character does to the number of following characters that its piece takes in any case.
# States: 0 none, 1 the one behind a space, 2 one letter of a contraction, 3 two letters.
FREE, AFTER_SPACE, ONE_MORE, TWO_MORE = range(4)


def _function(*ends: int) -> int:
    """A function of the four states, as one byte: the new state of each."""
    return sum(end << 2 * i for i, end in enumerate(ends))


PLAIN = _function(FREE, FREE, FREE, ONE_MORE)
SPACE = _function(*[AFTER_SPACE] * 4)
APOSTROPHE_1 = _function(ONE_MORE, FREE, FREE, ONE_MORE)
APOSTROPHE_2 = _function(TWO_MORE, FREE, FREE, ONE_MORE)


@lru_cache(1)
def character_classes() -> np.ndarray:
    """Letter, number, white space or other, by code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)), np.uint8)
    for ranges, kind in ((NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER)):
        for a, b in ranges:
            table[a : b + 1] = kind
    table[WHITE_SPACE] = WHITE
    return table


@lru_cache(1)
def compositions() -> np.ndarray:
    """For two functions of states, the function that applies the first and then the second."""
    f, g = np.arange(256)[:, None], np.arange(256)[None, :]
    return sum((g >> 2 * (f >> 2 * i & 3) & 3) << 2 * i for i in range(4)).astype(np.uint8)


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the pieces begin that are encoded one by one.

    A piece is a contraction such as 're, or a run of letters, numbers or other
    characters with a space before it, or white space.  Each character acts as a
    function on a small state.  Composing functions is associative, so all states come
    from a scan that doubles its reach each time, until nothing depends on what is before.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    new_text = np.zeros(n + 2, bool)
    new_text[text_starts] = True
    new_text[n:] = True
    kind = character_classes()[points]
    later = np.r_[kind[1:], WHITE]
    white = kind == WHITE
    before_word = white & ~new_text[1 : n + 1] & (later != WHITE)
    kind[before_word] = LAST_WHITE

    act = np.full(n, PLAIN, np.uint8)
    act[before_word & (points == 32)] = SPACE
    quote = np.flatnonzero(points == 39)
    quote = quote[new_text[quote] | (kind[quote - 1] != OTHER)]
    one = np.where(new_text[quote + 1], 0, points[np.minimum(quote + 1, n - 1)])
    two = np.where(new_text[quote + 1] | new_text[quote + 2], 0, points[np.minimum(quote + 2, n - 1)])
    act[quote[np.isin(one, [ord(c) for c in "stmd"])]] = APOSTROPHE_1
    pair = np.zeros(len(quote), bool)
    for a, b in ("re", "ve", "ll"):
        pair |= (one == ord(a)) & (two == ord(b))
    act[quote[pair]] = APOSTROPHE_2

    act[0] = _function(*[act[0] & 3] * 4)
    reach, after = 1, compositions()
    while reach < n and (act != (act & 3) * 85).any():
        act[reach:] = after[act[:-reach], act[reach:]]
        reach *= 2
    state = np.r_[0, act & 3]
    changed = np.r_[True, kind[1:] != kind[:-1]]
    contraction_over = np.r_[False, state[: n - 1] == ONE_MORE]
    return np.flatnonzero((state[:n] == FREE) & (changed | contraction_over) | new_text[:n])


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Join the neighbours with the lowest rank, the first of equals, until no pair has a rank."""
    if piece in ranks:
        return [piece]
    return _merge_short(piece, ranks.get) if len(piece) <= 64 else _merge_long(piece, ranks.get)


def _merge_short(piece: bytes, rank) -> list[bytes]:
    """With a list of the ranks of all pairs, which is fastest for words."""
    none = 1 << 60
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [rank(piece[i : i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (low := min(pairs)) < none:
        i = pairs.index(low)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = rank(parts[i] + parts[i + 1], none)
    return parts


def _merge_long(piece: bytes, rank) -> list[bytes]:
    """With a heap of pairs, whose time barely grows faster than the piece."""
    n = len(piece)
    end, left = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that begins here; -1: none begins
    queue = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
    heapq.heapify(queue)
    while queue:
        _, i, stop = heapq.heappop(queue)
        j = end[i]
        if j < 0 or j >= n or end[j] != stop:
            continue
        end[i], end[j] = stop, -1
        if stop < n:
            left[stop] = i
            if (r := rank(piece[i : end[stop]])) is not None:
                heapq.heappush(queue, (r, i, end[stop]))
        if i and (r := rank(piece[left[i] : stop])) is not None:
            heapq.heappush(queue, (r, left[i], stop))
    out, i = [], 0
    while i < n:
        out.append(piece[i : end[i]])
        i = end[i]
    return out


class Tokenizer:
    """Encodes and decodes with the ranks of a vocabulary file: a base64 token and its rank per line."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._remember()

    def _remember(self) -> None:
        # The ids of a piece as packed 32-bit numbers.
        self.pieces = Recent(lambda piece: b"".join([self.ranks[part].to_bytes(4, "little") for part in merge(piece, self.ranks)]), REMEMBERED)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self._remember()

    @property
    def lengths(self) -> np.ndarray:
        return self._tokens()[1]

    def _tokens(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens in one array of bytes, with the length and the start of each."""
        if not hasattr(self, "_flat"):
            tokens = [b""] * (max(self.ranks.values()) + 1)
            for token, rank in self.ranks.items():
                tokens[rank] = token
            sizes = np.array([len(t) for t in tokens])
            self._flat = np.frombuffer(b"".join(tokens), np.uint8), sizes, np.cumsum(sizes) - sizes
        return self._flat

    def packed_ids(self, texts: pa.Array) -> list[bytes]:
        """For each text its ids as packed 32-bit numbers."""
        ids = []
        for _, rows, data, ends in slabs(texts):
            lead = np.flatnonzero(data & 0xC0 != 0x80)
            points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
            starts = np.unique(np.searchsorted(lead, ends[:-1][np.diff(ends) > 0]))
            cuts = np.r_[lead[piece_starts(points, starts)], len(data)]
            text, ids_of = data.tobytes(), self.pieces.__getitem__
            of_text = np.searchsorted(cuts, ends).tolist()
            cuts = cuts.tolist()
            for a, b in zip(of_text[:-1], of_text[1:]):
                ids.append(b"".join([ids_of(text[i:j]) for i, j in zip(cuts[a:b], cuts[a + 1 : b + 1])]))
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """For each text its ids, and the byte of the text at which each token ends."""
        ids = self.packed_ids(texts)
        counts = np.array([len(found) // 4 for found in ids], np.int64)
        offsets = np.r_[0, np.cumsum(counts)]
        flat = np.frombuffer(b"".join(ids), "<i4")
        del ids
        upto = np.empty(len(flat), np.int32)
        lengths = self.lengths.astype(np.int32)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            np.cumsum(lengths[flat[a:b]], out=upto[a:b])
        lists = [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(x)) for x in (flat, upto)]
        return pa.StructArray.from_arrays(lists, ["ids", "ends"])

    def decode(self, tokens: pa.Array) -> pa.Array:
        """The bytes of each list of tokens; every token goes to the place that its end gives."""
        flat, sizes, at = self._tokens()
        out = []
        for ids, ends in zip(tokens.field("ids"), tokens.field("ends")):
            ids, ends = ids.values, ends.values
            if ids is None or not len(ids):
                out.append(b"")
                continue
            ids, ends = ids.to_numpy(), ends.to_numpy().astype(np.int64)
            n = sizes[ids]
            source = np.repeat(at[ids] - (ends - n), n) + np.arange(ends[-1])
            out.append(flat[source].tobytes())
        return pa.array(out, pa.binary())


def _loaded(spark: SparkSession, path: str):
    """The tokenizer, built once by each worker from the broadcast vocabulary."""
    tokenizer = Tokenizer(path)
    shared = spark.sparkContext.broadcast(tokenizer)
    return lambda: shared.value


def encode(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``tokens``: ``ids`` and ``ends``, the byte of the text at which each token ends.

    ``vocabulary`` is the path of a rank file on the machine of the Spark driver.  Every
    piece of a text is encoded by itself, and strings that look like special tokens are
    ordinary text.  A null text has no tokens.  Bytes that aren't UTF-8 become U+FFFD.
    ``tokens`` replaces an input column of the same name.
    """
    tokenizer = _loaded(docs.sparkSession, vocabulary)

    @F.arrow_udf("ids array<int>, ends array<int>")
    def column(texts: pa.Array) -> pa.Array:
        return tokenizer().encode(texts)

    rows = docs.select(packed(docs))
    return rows.select(*unpacked(docs.columns, {"tokens": column(F.make_valid_utf8(F.col(f"row.`{text}`")))}))


def replace_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Like :func:`encode`, but without the texts, which the tokens can bring back.

    Results leave a task in small batches, so its memory doesn't grow with the tokens.
    """
    tokenizer = _loaded(docs.sparkSession, vocabulary)
    rest = docs.drop(text)
    rows = docs.select(packed(rest), F.make_valid_utf8(F.col(f"`{text}`")).alias("text"))
    tokens = T.StructType([T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("ids", "ends")])

    def task(batches):
        for batch in batches:
            others, texts = batch.columns
            for first, n, _, _ in slabs(texts):
                coded = tokenizer().encode(texts.slice(first, n))
                yield pa.RecordBatch.from_arrays([others.slice(first, n), coded], ["row", "tokens"])

    coded = rows.mapInArrow(task, T.StructType([rows.schema["row"], T.StructField("tokens", tokens)]))
    return coded.select(*unpacked(rest.columns, {"tokens": F.col("tokens")}))


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """The number of tokens that :func:`encode` gives for ``text``.

    Where only the number counts, the ``tiktoken`` library finds it in half the time.
    """
    ranks = spark.sparkContext.broadcast(Tokenizer(vocabulary).ranks)
    library = []

    @F.arrow_udf("long")
    def column(texts: pa.Array) -> pa.Array:
        if not library:
            library.append(tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={}))
        return pa.array([len(library[0].encode_ordinary(t.as_py() or "")) for t in texts], pa.int64())

    return column(F.make_valid_utf8(text))


def decoded(spark: SparkSession, tokens: Column, vocabulary: str) -> Column:
    """The bytes that ``tokens``, as :func:`encode` gives them, stand for."""
    tokenizer = _loaded(spark, vocabulary)

    @F.arrow_udf("binary")
    def column(values: pa.Array) -> pa.Array:
        return tokenizer().decode(values)

    return column(tokens)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: the number of tokens, and digests of the ids and of the decoded text."""
    coded = encode(docs.select("doc_id", "text"), vocabulary).select("doc_id", "tokens")
    return coded.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded(docs.sparkSession, F.col("tokens"), vocabulary), 256).alias("decoded_sha256"),
    )


def byte_bpe(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document; ``vocabulary`` defaults to a file in TOKENIZER_DIR."""
    return token_digests(documents(spark, tables_dir), vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
