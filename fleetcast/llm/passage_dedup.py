"""Removal of passages that an earlier document already has.

A word goes when a run of ``WINDOW`` words around it also stands in a document with a
smaller id. The first document keeps its passage. Windows are judged on the given texts.

1. Each window is filed under its smallest hash of ``ANCHOR`` words. Neighbouring
   windows mostly share that anchor and form one stretch. Equal windows have equal anchors.
2. Anchors of a single document are dropped. Of equal stretches, one per anchor goes on,
   with the smallest id that has it, so a thousand copies weigh as much as one.
3. The stretches are dealt to shards by anchor. Each shard builds a compressed FM-index
   of its stretches and streams them against it: backward search over a wavelet matrix gives
   the suffix interval of every window, and the smallest document id in it.
   Anchors with too many words for a shard, such as a phrase that stands in every document,
   go to none: their windows are dealt by the hash of all their words, which gives the same ids.
4. Windows whose smallest id is below the document's own are cut from its text.

Rows with a null id neither lose words nor take any from others. Rows that share an id take none
from each other. Null texts and texts below ``WINDOW`` words stay as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.fm_index import PassageIndex
from fleetcast.llm.frames import written
from fleetcast.llm.word_arrays import mix, text_blocks, window_hashes, word_bounds, word_hashes

WINDOW, ANCHOR = 50, 8
#: Words of a shard's index, about.
SHARD_WORDS = 400_000


def _text_hash(words: bytes) -> str:
    return hashlib.sha256(words).hexdigest()


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each place on."""
    done, power = 1, values
    while done * 2 <= width:
        power = np.minimum(power[:-done], power[done:])
        done *= 2
    rest = width - done
    return np.minimum(power[:len(power) - rest], power[rest:]) if rest else power


def stretches(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first word, number of windows, anchor, hash of the words.

    ``first`` holds the index of each text's first word, and the end.
    """
    none = tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    if len(words) < WINDOW:
        return none
    windows = window_hashes(words, WINDOW)
    anchors = _least_ahead(window_hashes(words, ANCHOR), WINDOW - ANCHOR + 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(windows)]
    inside = np.arange(len(windows)) + WINDOW <= first[text + 1]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (anchors[1:] != anchors[:-1])
    starts = np.flatnonzero(new)
    if not len(starts):
        return none
    counts = np.add.reduceat(inside.astype(np.int64), starts)
    # A stretch is known by its first and last window, which must overlap: longer ones are cut.
    parts = -(-counts // WINDOW)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, counts = np.repeat(starts, parts) + nth * WINDOW, np.minimum(np.repeat(counts, parts) - nth * WINDOW, WINDOW)
    content = mix(windows[starts] + np.uint64(3) * mix(windows[starts + counts - 1]) + counts.astype(np.uint64))
    return text[starts], starts - first[text[starts]], counts, anchors[starts].view(np.int64), content.view(np.int64)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, bounds in text_blocks(batch.column(2)):
            opens, closes, first = word_bounds(data, bounds)
            text, starts, counts, anchors, contents = stretches(word_hashes(data, opens, closes), first)
            offsets = pa.array(np.searchsorted(text, np.arange(len(bounds))).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(column)) for column in (starts, counts, anchors, contents)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, end - row), batch.column(1).slice(row, end - row), pa.array(np.diff(first)),
                pa.array([_text_hash(b" ".join(data[a:b].tobytes().split())) for a, b in zip(bounds[:-1], bounds[1:])]), *lists,
            ], ["doc_id", "row", "n_words", "text_hash", "start", "windows", "anchor", "content"])


def _words_of_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A row is a text with the stretches to take from it.
    for batch in batches:
        taken = batch.column(2).to_pylist()
        for row, _, data, bounds in text_blocks(batch.column(1)):
            opens, closes, first = word_bounds(data, bounds)
            words = word_hashes(data, opens, closes)
            found = [(s["content"], s["anchor"], batch.column(0)[row + i].as_py(), words[first[i] + s["start"]:][:s["windows"] + WINDOW - 1].tobytes()) for i in range(len(bounds) - 1) for s in taken[row + i]]
            yield pa.RecordBatch.from_pydict(dict(zip(("content", "anchor", "doc_id", "words"), zip(*found)))) if found else pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3 + [pa.array([], pa.binary())], ["content", "anchor", "doc_id", "words"])


def _search_shard(stretches: pa.Table) -> pa.Table:
    index = PassageIndex([np.frombuffer(w.as_buffer(), np.uint64) for w in stretches["words"]], stretches["doc_id"].to_numpy(), WINDOW)
    cuts, owners = [], []
    for least in index.least_numbers():
        changes = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        cuts.append(changes)
        owners.append(least[changes])
    return pa.table([stretches["content"], pa.array(cuts, pa.list_(pa.int64())), pa.array(owners, pa.list_(pa.int64()))], ["content", "cuts", "owners"])


def _hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        windows = [window_hashes(np.frombuffer(w.as_buffer(), np.uint64), WINDOW).view(np.int64) for w in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(windows, pa.list_(pa.int64()))], ["content", "doc_id", "windows"])


def _search_by_window(passages: DataFrame) -> DataFrame:
    """What :func:`_search_shard` finds, without any task that needs all passages of an anchor."""
    hashed = passages.select("content", "doc_id", "words").mapInArrow(_hash_windows, "content long, doc_id long, windows array<long>")
    windows = written(hashed.select("content", "doc_id", F.posexplode("windows").alias("at", "window")), "crowded-windows")
    # Written apart, so that a join on a frequent window can be split.
    shared = written(windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("window", "low"), "shared-windows")
    # Only windows that an earlier document has are looked up; the passage's own id owns the others.
    earlier = windows.join(shared, "window").where("low < doc_id").groupBy("content").agg(F.map_from_entries(F.collect_set(F.struct("at", "low"))).alias("earlier"))
    places = F.sequence(F.lit(0), (F.octet_length("words") / 8).cast("int") - WINDOW)
    owners = F.transform(places, lambda at: F.coalesce(F.try_element_at("earlier", at), "doc_id"))
    return passages.join(earlier, "content", "left").select("content", places.cast("array<long>").alias("cuts"), owners.alias("owners"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, row, text, found in zip(*(c.to_pylist() for c in batch.columns)):
            words = text.encode().split()
            change = np.zeros(len(words) + 1, dtype=np.int64)
            for s in found:
                ends = [*s["cuts"][1:], s["windows"]]
                for a, b, owner in zip(s["cuts"], ends, s["owners"]):
                    if owner < doc_id:
                        change[s["start"] + a] += 1
                        change[s["start"] + b - 1 + WINDOW] -= 1
            kept = np.cumsum(change[:-1]) == 0
            left = b" ".join([w for w, k in zip(words, kept) if k])
            out.append((doc_id, row, int((~kept).sum()), _text_hash(left), left.decode()))
        yield pa.RecordBatch.from_pydict(dict(zip(("doc_id", "row", "n_removed", "kept_hash", "kept_text"), zip(*out)))) if out else batch.slice(0, 0).select([0, 1]).append_column("n_removed", pa.array([], pa.int64())).append_column("kept_hash", pa.array([], pa.string())).append_column("kept_text", pa.array([], pa.string()))


def cut_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed, the hash of the words that stay, and, where any went, ``kept_text``.

    The hash is the SHA-256 of the kept words joined by single spaces, as is ``kept_text``.
    """
    body = F.coalesce(text, F.lit(""))
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(doc_id, body).alias("row"), body.alias("text"))
    read = written(texts.mapInArrow(_read, "doc_id long, row long, n_words long, text_hash string, start array<long>, windows array<long>, anchor array<long>, content array<long>"), "stretches")

    filed = read.where("doc_id is not null").select("doc_id", "row", F.explode(F.arrays_zip("start", "windows", "anchor", "content")).alias("s")).select("doc_id", "row", "s.*")
    shared = filed.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("anchor")
    shared = written(shared, "shared-anchors")
    filed = written(filed.join(shared, "anchor"), "shared-stretches")
    sources = written(texts.join(filed.select("doc_id", "row").distinct(), ["doc_id", "row"]).select("doc_id", "row", "text"), "shared-texts")

    firsts = filed.groupBy("content", "anchor").agg(F.min(F.struct("doc_id", "row", "start", "windows")).alias("at"))
    firsts = firsts.groupBy("at.doc_id", "at.row").agg(F.collect_list(F.struct("content", "anchor", "at.start", "at.windows")).alias("taken"))
    passages = sources.join(firsts, ["doc_id", "row"]).select("doc_id", "text", "taken").mapInArrow(_words_of_stretches, "content long, anchor long, doc_id long, words binary")
    passages = written(passages, "passages")
    sizes = written(passages.groupBy("anchor").agg(F.sum(F.octet_length("words") / 8).alias("n_words")), "anchor-sizes")
    is_crowded = F.col("n_words") > SHARD_WORDS / 4
    n_words = sizes.where(~is_crowded).agg(F.sum("n_words")).first()[0] or 0
    shards = max(1, int(n_words // SHARD_WORDS))
    crowded = written(sizes.where(is_crowded).select("anchor"), "crowded-anchors")
    any_crowded = not crowded.isEmpty()
    dealt = passages.join(crowded, "anchor", "left_anti") if any_crowded else passages
    # A text that stands in two rows yields its stretches twice; that does not change the least id.
    searched = dealt.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInArrow(_search_shard, "content long, cuts array<long>, owners array<long>")
    if any_crowded:
        searched = searched.unionByName(_search_by_window(passages.join(crowded, "anchor", "left_semi")))
    searched = written(searched.dropDuplicates(["content"]), "passage-owners")

    hits = filed.join(searched, "content").where(F.exists("owners", lambda x: x < F.col("doc_id")))
    hits = hits.groupBy("doc_id", "row").agg(F.collect_list(F.struct("start", "windows", "cuts", "owners")).alias("found"))
    cut = sources.join(hits, ["doc_id", "row"]).select("doc_id", "row", "text", "found").mapInArrow(_cut, "doc_id long, row long, n_removed long, kept_hash string, kept_text string")
    cut = written(cut, "cut-texts").dropDuplicates(["doc_id", "row"])
    return read.select("doc_id", "row", "n_words", "text_hash").join(cut, ["doc_id", "row"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"), F.coalesce("kept_hash", "text_hash").alias("kept_hash"), "kept_text",
    )
