"""Byte-pair encoding of whole texts, long ones in halves that are joined exactly.

Short texts are encoded where they lie. Words repeat, so each Python worker
remembers the ids of the words it has met. A text above ``LONG_TEXT`` characters is cut
into halves, again and again, without regard to words. Spark spreads the
pieces over its tasks. Neighbouring pieces are then joined in a tree: a window
around each join is encoded again and grows until its first and last tokens
agree with the tokens that both sides already have.

Why agreement is enough: the tokenizer never joins characters across white
space, and inside an unbroken run of letters a sequence of tokens is the
encoding of its text exactly when each neighbouring pair is the encoding of
the pair's text. Windows therefore only start and end at white space or
inside a run of letters, and grow past anything else.

A null text is encoded as an empty one. Repeated rows are encoded alike.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetcast.llm.frames import shield, unshield, written

#: Texts above this many characters are cut into pieces of at most half as many.
LONG_TEXT = 1 << 16
#: Characters on each side of a join that are first encoded again.
FIRST_WINDOW = 32
#: Distinct words after which a worker forgets those that it has not met since it last forgot some.
REMEMBERED_WORDS = 150_000
#: New words that are encoded in one call.
WORDS_AT_ONCE = 500


@lru_cache(maxsize=2)
def load_tokenizer(spec: str) -> Tokenizer:
    """The tokenizer of a JSON text, without truncation and padding."""
    # Spark runs one task per core; threads inside a task would only add memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Encodes texts word by word, remembering the ids of each distinct word."""

    def __init__(self, spec: str):
        self._spec = spec
        self._ids: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        # All tasks of a worker share one encoder, with the words it knows.
        return word_encoder, (self._spec,)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Kept here, as finding it by its JSON text again would compare megabytes for every text.
        return load_tokenizer(self._spec)

    @cached_property
    def _tokens(self) -> np.ndarray:
        ids = self.tokenizer.get_vocab(with_added_tokens=True).values()
        return np.array([self.tokenizer.id_to_token(i) for i in range(max(ids, default=-1) + 1)], dtype=object)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        # Only white space that every part of the tokenizer agrees on separates words.
        split = [text.replace("\n", " ").replace("\r", " ").replace("\t", " ").split(" ") for text in texts]
        if len(self._ids) > REMEMBERED_WORDS:
            self._ids, self._older = {"": b""}, self._ids
        known, older = self._ids, self._older
        unmet = set().union(*split).difference(known)
        met_before = [word for word in unmet if word in older]
        known.update((word, older[word]) for word in met_before)
        new = list(unmet.difference(met_before))
        for i in range(0, len(new), WORDS_AT_ONCE):
            part = new[i:i + WORDS_AT_ONCE]
            # One text of many words costs less than as many texts; no token spans white space.
            coded = encode_stretch(self.tokenizer, " ".join(part))
            ids, first = coded.ids.tobytes(), 0
            for word, end in zip(part, np.searchsorted(coded.starts, np.cumsum([len(word) + 1 for word in part])).tolist()):
                known[word] = ids[4 * first:4 * end]
                first = end
        return [np.frombuffer(b"".join([known[word] for word in words]), dtype="<u4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids of this encoder stand for."""
        if self.tokenizer.decoder is not None:
            return decode_ids(self.tokenizer, ids)
        # Without a decoder of its own, a tokenizer puts spaces between the tokens.
        return " ".join(self._tokens[ids].tolist())


@lru_cache(maxsize=1)
def word_encoder(spec: str) -> WordEncoder:
    """This process's encoder for the tokenizer of a JSON text."""
    return WordEncoder(spec)


def decode_ids(tokenizer: Tokenizer, ids: np.ndarray) -> str:
    """The text that the ids stand for."""
    return tokenizer.decode(ids.tolist(), skip_special_tokens=False)


class Encoded:
    """Tokens of a stretch of text: ids, and the first and end character of each."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.ids, self.starts, self.ends = ids, starts, ends

    def __getitem__(self, part: slice) -> "Encoded":
        return Encoded(self.ids[part], self.starts[part], self.ends[part])

    @staticmethod
    def chain(parts: list["Encoded"]) -> "Encoded":
        return Encoded(*(np.concatenate([getattr(p, k) for p in parts]) for k in ("ids", "starts", "ends")))


def encode_stretch(tokenizer: Tokenizer, text: str, at: int = 0) -> Encoded:
    """Tokens of ``text``, whose first character is number ``at`` of the whole."""
    coded = tokenizer.encode(text, add_special_tokens=False)
    spans = np.array(coded.offsets, dtype=np.int64).reshape(-1, 2) + at
    return Encoded(np.array(coded.ids, dtype="<u4"), spans[:, 0], spans[:, 1])


def _safe_cut(tokenizer: Tokenizer, text: str, i: int) -> bool:
    """Whether encoding may start or end before character ``i`` without changing what lies beyond."""
    if i <= 0 or i >= len(text):
        return True
    before, after = text[i - 1], text[i]
    if before in " \t\n\r" or after in " \t\n\r":
        return True
    if not (before.isalpha() and after.isalpha() and unicodedata.is_normalized("NFC", before + after)):
        return False
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return all(text.find(t, max(0, i - len(t) + 1), i + len(t) - 1) < 0 for t in special)


def join_encoded(tokenizer: Tokenizer, text: str, left: Encoded, right: Encoded, join: int) -> Encoded:
    """The encoding of both sides together; ``join`` is the first character of the right one."""
    width = FIRST_WINDOW
    while True:
        low, high = max(0, join - width), min(len(text), join + width)
        width *= 2
        # The window starts with a token of the left side.
        i = int(np.searchsorted(left.starts, low, side="left"))
        a = 0 if low == 0 or i == len(left.ids) else int(left.starts[i])
        i = 0 if a == 0 else i
        while high < len(text) and not _safe_cut(tokenizer, text, high):
            high += 1
        if a and not _safe_cut(tokenizer, text, a):
            continue
        window = encode_stretch(tokenizer, text[a:high], a)
        whole_left, whole_right = a == 0, high == len(text)
        if not whole_left and not (len(window.ids) and a < join and window.ids[0] == left.ids[i] and window.ends[0] == left.ends[i] and left.ends[i] < join):
            continue
        if whole_right:
            return Encoded.chain([left[:i], window])
        # The last token that both the window and the right side have, the window's end aside.
        place = {(int(s), int(e), int(t)): k for k, (s, e, t) in enumerate(zip(right.starts, right.ends, right.ids)) if e <= high and _first_of_char(right, k)}
        for k in range(len(window.ids) - 1, 0, -1):
            at = place.get((int(window.starts[k]), int(window.ends[k]), int(window.ids[k])))
            if at is not None and window.starts[k] > join and window.ends[k] < high and _first_of_char(window, k):
                return Encoded.chain([left[:i], window[:k], right[at:]])


def _first_of_char(side: Encoded, k: int) -> bool:
    # Several tokens can share one character; only the first of them marks a place.
    return k == 0 or side.starts[k - 1] != side.starts[k]


def join_tree(tokenizer: Tokenizer, text: str, pieces: list[Encoded], cuts: list[int]) -> Encoded:
    """Join neighbouring pieces pairwise until one is left; ``cuts`` are their first characters."""
    while len(pieces) > 1:
        joined, kept = [], []
        for k in range(0, len(pieces), 2):
            kept.append(cuts[k])
            if k + 1 == len(pieces):
                joined.append(pieces[k])
                continue
            end = cuts[k + 2] if k + 2 < len(cuts) else len(text)
            a = cuts[k]
            one, two = _moved(pieces[k], -a), _moved(pieces[k + 1], -a)
            joined.append(_moved(join_encoded(tokenizer, text[a:end], one, two, cuts[k + 1] - a), a))
        pieces, cuts = joined, kept
    return pieces[0]


def _moved(side: Encoded, by: int) -> Encoded:
    return Encoded(side.ids, side.starts + by, side.ends + by)


def halves(start: int, end: int, most: int) -> list[int]:
    """First characters of the pieces of a stretch that is halved until none exceeds ``most``."""
    if end - start <= most:
        return [start]
    middle = (start + end) // 2
    return halves(start, middle, most) + halves(middle, end, most)


def encode_texts(docs: DataFrame, tokenizer_json: str, text: str = "text", long_text: int = LONG_TEXT, decoded: str | None = None) -> DataFrame:
    """All columns of ``docs`` and ``token_ids``: the ids of the whole text as little-endian 32-bit integers.

    ``tokenizer_json`` is the content of a tokenizer file. ``decoded`` names one more column for
    the text that the ids stand for; it comes from the same pass.
    """
    rows, names = shield(docs)
    body = F.col(names[text])

    encoder = WordEncoder(tokenizer_json)

    # Arrow would hand over thousands of whole texts at once, held outside the heap; a plain function is given a hundred.
    @F.udf("struct<ids:binary,decoded:string>", useArrow=False)
    def encode_short(whole: str | None) -> tuple[bytes, str | None]:
        ids = encoder.encode([whole or ""])[0]
        return ids.tobytes(), encoder.decode(ids) if decoded else None

    is_long = F.coalesce(F.char_length(body) > long_text, F.lit(False))
    short = rows.where(~is_long).withColumn("_coded", encode_short(body))
    short = short.select(*unshield(names), F.col("_coded.ids").alias("token_ids"), *([F.col("_coded.decoded").alias(decoded)] if decoded else []))
    long_rows = rows.where(is_long)
    if long_rows.isEmpty():
        return short
    long_rows = written(long_rows.withColumn("_row", F.monotonically_increasing_id()), "long-texts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, whole in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                cuts = halves(0, len(whole), long_text // 2)
                yield pa.RecordBatch.from_pydict({"_row": [row] * len(cuts), "_at": cuts, "_piece": [whole[a:b] for a, b in zip(cuts, [*cuts[1:], len(whole)])]})

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_json)
        for batch in batches:
            for row, at, piece in zip(*(c.to_pylist() for c in batch.columns)):
                coded = encode_stretch(tokenizer, piece, at)
                yield pa.RecordBatch.from_pydict({"_row": [row], "_at": [at], "_piece": [piece], "_ids": [coded.ids.tobytes()], "_starts": [coded.starts.tobytes()], "_ends": [coded.ends.tobytes()]})

    def join_row(pieces: pa.Table) -> pa.Table:
        # One group is one text, which was one row before.
        row, cuts, texts, *sides = pieces.sort_by("_at").to_pydict().values()
        coded = [Encoded(np.frombuffer(i, "<u4"), np.frombuffer(s, np.int64), np.frombuffer(e, np.int64)) for i, s, e in zip(*sides)]
        whole = join_tree(load_tokenizer(tokenizer_json), "".join(texts), coded, cuts)
        back = decode_ids(load_tokenizer(tokenizer_json), whole.ids) if decoded else None
        return pa.table({"_row": row[:1], "_ids": pa.array([whole.ids.tobytes()], pa.binary()), "_back": pa.array([back], pa.string())})

    pieces = long_rows.select("_row", body).mapInArrow(cut, "_row long, _at long, _piece string")
    coded = pieces.repartition("_row", "_at").mapInArrow(encode_pieces, "_row long, _at long, _piece string, _ids binary, _starts binary, _ends binary")
    joined = coded.groupBy("_row").applyInArrow(join_row, "_row long, _ids binary, _back string")
    whole = long_rows.join(joined, "_row").select(*unshield(names), F.col("_ids").alias("token_ids"), *([F.col("_back").alias(decoded)] if decoded else []))
    return short.unionByName(whole)
