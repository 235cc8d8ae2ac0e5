"""Count tokens at every prefix of a text, so that questions about lengths need no second encoding."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm.common import Recent, documents, packed, slabs, unpacked, word_spans

VOCABULARY = "word_bpe_49k.json"
END = "\u0100"  # behind the last byte of a piece; bytes are written as the characters 0 to 255
NEVER = 1 << 60
REMEMBERED = 300_000  # recent words, and beginnings of pieces, whose counts a worker keeps
SHORT = 48  # pieces up to this length are remembered, and their counts fit into bytes
# The pieces of words in Latin-1, in small letters.  White space beyond ASCII isn't among them.
LATIN = re.compile(r"[!-~\xa1-\xff]*")
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff]+|[0-9\xb2\xb3\xb9\xbc-\xbe]|[^a-z0-9\xaa\xb5\xba\xdf-\xf6\xf8-\xff\xb2\xb3\xb9\xbc-\xbe]+")


def byte_symbols() -> dict[str, str]:
    """The character that stands for each byte in a vocabulary file: itself if it prints, or else the next free one."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in prints]
    return {chr(b): chr(b) for b in prints} | {chr(256 + i): chr(b) for i, b in enumerate(rest)}


class PrefixCounter:
    """Token counts of all prefixes, for a BPE vocabulary with word ends in a ``tokenizers`` file.

    The last token of a piece's beginning, and the number of tokens before it, follow from
    those of shorter beginnings: a token can end the beginning if no merge would ever have
    joined it with the last token of what is in front of it.  Exactly one token can.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model, byte_of = described["model"], str.maketrans(byte_symbols())

        def raw(token: str) -> str:
            ends = token.endswith(model["end_of_word_suffix"])
            return token[: -len(model["end_of_word_suffix"])].translate(byte_of) + END if ends else token.translate(byte_of)

        merges = [tuple(map(raw, m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
        self.order = {pair: i for i, pair in enumerate(merges)}
        self.halves = {a + b: (a, b) for a, b in reversed(merges)}
        self.edges: tuple[dict, dict] = ({}, {})
        special = sorted((re.escape(t["content"]) for t in described["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(special) or r"(?!)")
        tokens = map(raw, model["vocab"])
        self.names = [t for t in tokens if t not in self.halves or self._apart(*self.halves[t], self.order[self.halves[t]])]
        self.tokens = {t: i for i, t in enumerate(self.names)}
        self.longest = max(map(len, self.tokens))
        self._remember()

    def _remember(self) -> None:
        self.words = Recent(lambda word: array("i", self.word(word.decode())).tobytes(), REMEMBERED)
        self.pieces = Recent(self._piece, REMEMBERED)
        self.beginnings = Recent(self._beginning, REMEMBERED)
        self.neighbours = Recent(lambda pair: self._apart(self.names[pair >> 32], self.names[pair & 0xFFFFFFFF]), REMEMBERED)
        self.normal = Recent(self.library.normalizer.normalize_str, REMEMBERED)

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if not isinstance(v, Recent)}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self._remember()

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The symbols that stood at one end of a token while it was merged, each with the merge that ended it."""
        found, until = [], NEVER
        while token in self.halves:
            found.append((token, until))
            pair = self.halves[token]
            token, until = pair[side], self.order[pair]
        return found + [(token, until)]

    def _apart(self, left: str, right: str, before: int = NEVER) -> bool:
        """Whether no merge older than ``before`` joins the end of ``left`` with the start of ``right``."""
        ends, starts = self.edges
        if left not in ends:
            ends[left] = self._edge(left, 1)
        if right not in starts:
            starts[right] = self._edge(right, 0)
        for a, i in ends[left]:
            for b, j in starts[right]:
                m = self.order.get((a, b))
                if m is not None and m < i and m <= j and m < before:  # of equal merges, the left one comes first
                    return False
        return True

    def _last(self, text: str, end: str, ahead) -> tuple[int, int]:
        """The last token of ``text`` and the number of its tokens; ``ahead`` tells both for a shorter beginning."""
        token, stop = self.tokens.get, len(text)
        text += end
        if (found := token(text)) is not None:
            return found, 1
        for start in range(max(1, stop - self.longest), stop):
            if (found := token(text[start:])) is not None:
                last, count = ahead(start)
                if self.neighbours[last << 32 | found]:
                    return found, count + 1
        raise ValueError(f"the vocabulary has no tokens for {text!r}")

    def _beginning(self, text: str) -> int:
        """The last token and the number of tokens of a beginning behind which the piece goes on, in one number."""
        last, count = self._last(text, "", lambda stop: divmod(self.beginnings[text[:stop]], 256))
        return last << 8 | count

    def _piece(self, text: str) -> bytes:
        """The number of tokens of each beginning of a short piece."""
        last = self._last(text, END, lambda stop: divmod(self.beginnings[text[:stop]], 256))[1]
        return self.pieces[text[:-1]] + bytes([last]) if len(text) > 1 else bytes([last])

    def piece(self, text: str) -> bytes | list[int]:
        """The number of tokens of each beginning of a piece."""
        if text in ("'re", "'ve", "'ll"):  # cut after two characters, it is two pieces
            return bytes([1, 2, self.pieces[text][2]])
        if len(text) <= SHORT:
            return self.pieces[text]
        found, counts = [(0, 0)], []
        for stop in range(1, len(text) + 1):
            skipped = max(0, stop - self.longest - 1)  # the last token begins behind this
            part = text[skipped:stop]

            def ahead(start: int) -> tuple[int, int]:
                return found[skipped + start]

            found.append(self._last(part, "", ahead))
            counts.append(self._last(part, END, ahead)[1])
        return counts

    def _plain(self, text: str) -> list[int]:
        """Counts for a word without special strings."""
        found: list[int] = []
        total = 0
        if LATIN.fullmatch(text):
            for piece in PIECES.findall(text.lower()):
                counts = self.piece(piece if piece.isascii() else piece.encode().decode("latin-1"))
                if not piece.isascii():
                    counts = _by_character(piece, counts)
                found += [total + n for n in counts] if total else counts
                total = found[-1]
            return found
        groups = self._composed(text)
        sizes = [len(self.normal[g]) for g in groups]
        normal = "".join([self.normal[g] for g in groups])
        for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(normal):
            found += [total] * (a - len(found))
            found += [total + n for n in _by_character(normal[a:b], self.piece(normal[a:b].encode().decode("latin-1")))]
            total = found[-1]
        found += [total] * (len(normal) - len(found))
        ends = np.cumsum(sizes)
        return np.repeat(np.r_[0, found][ends], [len(g) for g in groups]).tolist()

    @staticmethod
    def _composed(text: str) -> list[str]:
        """The characters of ``text``, with those together that normalising composes."""
        if unicodedata.is_normalized("NFC", text):
            return list(text)
        groups: list[list[str]] = []
        for c in text:
            if groups and (unicodedata.combining(c) or not _stays(groups[-1], c)):
                groups[-1].append(c)
            else:
                groups.append([c])
        return ["".join(g) for g in groups]

    def word(self, text: str) -> list[int]:
        """The number of tokens of each beginning of a word, which has no ASCII white space."""
        found: list[int] = []
        start = total = 0
        while match := self.special.search(text, start):
            found += [total + n for n in self._plain(text[start : match.end() - 1])]
            total = (found[match.start() - 1] if match.start() > start else total) + 1
            found.append(total)
            start = match.end()
        return found + [total + n for n in self._plain(text[start:])] if start else self._plain(text)

    def texts(self, texts: pa.Array):
        """For each text the number of tokens of all its prefixes, by characters."""
        for _, rows, data, ends in slabs(texts, 1 << 20):
            starts, stops, _ = word_spans(data, ends)
            text = data.tobytes()
            words = [text[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
            inside = np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<i4")
            lead = np.r_[0, np.cumsum(data & 0xC0 != 0x80)]
            first, last = lead[starts], lead[stops]
            # A word's counts go on from the total of the words before it; white space adds none.
            sizes = last - first
            of_word = inside[np.cumsum(sizes) - 1] if len(words) else np.zeros(0, np.int64)
            before = np.r_[0, np.cumsum(of_word, dtype=np.int64)]
            begun = np.zeros(lead[-1] + 1, np.int64)
            begun[last] = of_word
            counts = np.cumsum(begun)[:-1]
            place = np.arange(len(inside)) + np.repeat(first - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
            counts[place] = inside + np.repeat(before[:-1], sizes)
            cuts = lead[ends]
            for a, b, total in zip(cuts[:-1], cuts[1:], before[np.searchsorted(starts, ends[:-1])]):
                yield counts[a:b] - total


def _by_character(piece: str, counts) -> list[int]:
    """Of counts for every byte of ``piece``, those where a character ends."""
    return [counts[i - 1] for i in accumulate([len(c.encode()) for c in piece])]


def _stays(group: list[str], c: str) -> bool:
    """Whether ``c`` remains a character of its own behind ``group``."""
    before = "".join(group)
    return unicodedata.normalize("NFC", before + c) == unicodedata.normalize("NFC", before) + unicodedata.normalize("NFC", c)


def _loaded(spark: SparkSession, path: str):
    shared = spark.sparkContext.broadcast(PrefixCounter(path))
    return lambda: shared.value


def prefix_counts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``prefix_tokens``: item ``i`` is the number of tokens of the first ``i + 1`` characters.

    ``vocabulary`` is the path of a ``tokenizers`` file on the machine of the Spark driver:
    a BPE model with word ends.  Counts are those of the library for the text cut there,
    without tokens that it adds around a text; special strings in a text are one token.
    Characters that the tokenizer composes into one share its count.  A null or empty text
    has an empty list.  Bytes that aren't UTF-8 become U+FFFD.  ``prefix_tokens`` replaces
    an input column of the same name.
    """
    counter = _loaded(docs.sparkSession, vocabulary)

    @F.arrow_udf("array<int>")
    def column(texts: pa.Array) -> pa.Array:
        found = list(counter().texts(texts))
        offsets = np.r_[0, np.cumsum([len(x) for x in found])].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *found]).astype(np.int32)))

    return docs.select(packed(docs)).select(*unpacked(docs.columns, {"prefix_tokens": column(F.make_valid_utf8(F.col(f"row.`{text}`")))}))


def fit_to_limit(docs: DataFrame, vocabulary: str, limit: int, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``limit_chars``, the most characters from the start that have at most ``limit`` tokens.

    Both are read off the counts of all prefixes (see :func:`prefix_counts`), which don't
    leave the task, so cutting a text to a budget costs no further encoding.  The new
    columns replace input columns of the same name.
    """
    counter = _loaded(docs.sparkSession, vocabulary)

    @F.arrow_udf("n_tokens long, limit_chars long")
    def column(texts: pa.Array) -> pa.Array:
        found = [(0, 0)]
        for counts in counter().texts(texts):
            total = int(counts[-1]) if len(counts) else 0
            fits = len(counts) if total <= limit else int(np.flatnonzero(np.r_[0, counts] <= limit)[-1])
            found.append((total, fits))
        return pa.StructArray.from_arrays([pa.array(x[1:], pa.int64()) for x in zip(*found)], ["n_tokens", "limit_chars"])

    rows = docs.select(packed(docs), column(F.make_valid_utf8(F.col(f"`{text}`"))).alias("new"))
    return rows.select(*unpacked(docs.columns, {c: F.col(f"new.{c}") for c in ("n_tokens", "limit_chars")}))


def token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """Per document: its bytes and tokens, whether it exceeds ``limit`` tokens, and how much of it would fit.

    ``vocabulary`` defaults to a file in TOKENIZER_DIR.
    """
    docs = documents(spark, tables_dir).select("doc_id", "text")
    counted = fit_to_limit(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), limit)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "limit_chars")
