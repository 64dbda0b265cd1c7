"""Removal of passages that repeat, inside a document or across documents.

A string of ``length`` bytes is repeated if it starts at more than one place
of the corpus. Sorting all suffixes of a corpus is out of reach, so the work
is narrowed down first:

1. Every window of ``length`` bytes picks an anchor, the inner string of
   ``ANCHOR`` bytes with the smallest hash. Equal windows pick equal anchors,
   so only documents that share an anchor can share a window.
2. The windows that chose one anchor span a fragment. Equal fragments collapse
   into their first occurrence by a grouped count.
3. Different fragments of one anchor meet in a suffix array, and the longest
   previous factors there tell which windows occur elsewhere.
4. An anchor with more different fragments than one task should hold (a common
   phrase, the edge of a very common passage) compares hashes instead: first
   of the core that sixteen neighbouring windows share, then of their whole
   span, and of the single windows only where the span is new but the core
   repeats. All are grouped counts that Spark combines
   before it shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrays import PrefixHash, chunks, group_starts, grouped, mix, text_bytes
from strata.llm.suffixes import repeats
from strata.session import stored, table_path

#: Bytes of an anchor. Longer anchors meet by chance less often, shorter ones are fewer.
ANCHOR = 64
#: Different fragments of one anchor that a suffix array compares; more are compared by hashes.
MOST_FRAGMENTS = 512
#: Neighbouring windows whose common core is compared before they are.
BIN = 16
#: Bytes in one suffix array, unless a single anchor has more.
ARRAY_BYTES = 1 << 19

_POSITION = np.uint64((1 << 24) - 1)


def _window_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, first window, last window, anchor, anchor's hash) of each run of windows with one anchor.

    Positions count from the start of ``data``, which must hold at most 2^24 bytes.
    """
    windows = len(data) - length + 1
    if windows <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = PrefixHash(data).windows(ANCHOR)
    least = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
    span, width = 1, length - ANCHOR + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchor = (least & _POSITION).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:windows]
    inside = np.arange(windows) + length <= offsets[1:][text]
    change = np.ones(windows + 1, dtype=bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(change)
    first, last = edges[:-1], edges[1:] - 1
    keep = inside[first]
    first, last = first[keep], last[keep]
    return text[first], first, last, anchor[first], hashes[anchor[first]]


def _anchors(length: int):
    """Arrow function from (doc_id, row_key, text) to one row per anchor."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for i, j in chunks(offsets):
                begin, end = int(offsets[i]), int(offsets[j])
                # A text beyond the limit of one pass is read in pieces that overlap by all but one byte of a window.
                for low in range(begin, max(end - length + 1, begin + 1), 1 << 23):
                    high = min(end, low + (1 << 23) + length - 1)
                    piece = data[low:high]
                    bounds = np.clip(offsets[i:j + 1], low, high) - low
                    text, first, last, anchor, key = _window_anchors(piece, bounds, length)
                    if not len(first):
                        continue
                    content = PrefixHash(piece).ranges(first, last + length)
                    shape = ((anchor - first) * 4096 + last - first).astype(np.uint64)
                    rows = pa.array(text + i)
                    yield pa.RecordBatch.from_arrays([
                        batch["doc_id"].take(rows), batch["row_key"].take(rows), pa.array(key.view(np.int64)),
                        pa.array(mix(content + mix(shape)).view(np.int64)),
                        pa.array(first + low - offsets[text + i]), pa.array((last - first + 1).astype(np.int32)),
                        pa.array((anchor - first).astype(np.int32))],
                        ["doc_id", "row_key", "anchor", "fragment", "start", "windows", "lead"])
    return find


def _fragments(length: int):
    """Arrow function from a document and its open fragments to fragment bytes or, for crowded anchors, bins of hashes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            wanted = batch["wanted"]
            counts = np.diff(wanted.offsets.to_numpy())
            rows, flat = np.repeat(np.arange(batch.num_rows), counts), wanted.flatten()
            anchor, start, windows, lead, crowded = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(5))
            key = batch["row_key"].to_numpy()[rows]
            for i, j in chunks(offsets):
                some = (rows >= i) & (rows < j)
                hashes, base = PrefixHash(data[offsets[i]:offsets[j]]), offsets[rows] - offsets[i]
                at = np.flatnonzero(some & ~crowded)
                if len(at):
                    text = [data[offsets[r] + s:offsets[r] + s + w + length - 1].tobytes()
                            for r, s, w in zip(rows[at], start[at], windows[at])]
                    none = pa.nulls(len(at), pa.int64())
                    yield _fragment_batch(anchor[at], batch["doc_id"].take(pa.array(rows[at])), key[at], start[at], windows[at],
                                          pa.array(text, pa.binary()), none, none, pa.nulls(len(at), pa.list_(pa.int64())))
                at = np.flatnonzero(some & crowded)
                if len(at):
                    # Bins count the bytes between a window's start and the anchor, so they line up in all documents.
                    low_bin = (lead[at] - windows[at] + 1) // BIN
                    n = lead[at] // BIN - low_bin + 1
                    of = np.repeat(at, n)
                    bin_ = np.repeat(low_bin, n) + np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
                    middle = start[of] + lead[of]
                    core = hashes.ranges(base[of] + middle - bin_ * BIN,
                                         base[of] + middle - bin_ * BIN - BIN + 1 + length)
                    first = np.maximum(start[of], middle - bin_ * BIN - BIN + 1)
                    last = np.minimum(start[of] + windows[of] - 1, middle - bin_ * BIN)
                    m = last - first + 1
                    window = np.repeat(base[of] + first, m) + np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m)
                    lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(m)]).astype(np.int32),
                                                     hashes.ranges(window, window + length).view(np.int64))
                    hull = hashes.ranges(base[of] + first, base[of] + last + length)
                    yield _fragment_batch(anchor[of], batch["doc_id"].take(pa.array(rows[of])), key[of], first, m,
                                          pa.nulls(len(of), pa.binary()),
                                          pa.array(mix(core + bin_.astype(np.uint64)).view(np.int64)),
                                          pa.array(hull.view(np.int64)), lists)
    return cut


def _fragment_batch(anchor, doc_id, key, start, windows, text, core, hull, hashes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor, pa.int64()), doc_id, pa.array(key, pa.int64()), pa.array(start, pa.int64()),
         pa.array(windows, pa.int32()), text, core, hull, hashes],
        ["anchor", "doc_id", "row_key", "start", "windows", "bytes", "core", "hull", "hashes"])


def _suffix_repeats(length: int, keep_first: bool):
    """Arrow function from fragments, sorted by anchor and document order, to the runs of repeated windows."""
    def runs(table: pa.Table) -> pa.RecordBatch:
        fragments = [np.frombuffer(x, np.uint8) for x in table["bytes"].to_pylist()]
        data = np.concatenate(fragments)
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in fragments])])
        windows = table["windows"].to_numpy().astype(np.int64)
        of = np.repeat(np.arange(len(windows)), windows)
        place = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
        found = repeats(data, offsets[of] + place, length, later=not keep_first)
        edge = np.diff(np.concatenate([[False], found, [False]]).astype(np.int8))
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
        # A run of flags may pass from one fragment into the next.
        borders = np.flatnonzero(found[1:] & found[:-1] & (of[1:] != of[:-1])) + 1
        first, last = np.sort(np.concatenate([first, borders])), np.sort(np.concatenate([last, borders - 1]))
        start = table["start"].to_numpy()[of[first]]
        return pa.RecordBatch.from_arrays(
            [pa.array(table["row_key"].to_numpy()[of[first]]), pa.array(start + place[first]),
             pa.array(start + place[last] + length)], ["row_key", "start", "end"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, "anchor"):
            once = group_starts(table, "anchor", "row_key", "start")  # repeated rows of one document count once here
            table = table.take(pa.array(once)) if len(once) < table.num_rows else table
            groups = np.append(group_starts(table, "anchor"), table.num_rows)
            ends = np.cumsum(np.concatenate([[0], pa.compute.binary_length(table["bytes"]).to_numpy()]))[groups]
            for i, j in chunks(ends, ARRAY_BYTES):
                yield runs(table.slice(groups[i], groups[j] - groups[i]))
    return match


def repeated_spans(docs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """(row_key, start, end) byte ranges covered by repeated windows; ranges of one row may overlap.

    ``docs`` has the columns doc_id, row_key and text. Counts are stored before
    they are joined back, so Spark can split the rows of a very common key.
    """
    schema = "doc_id long, row_key long, anchor long, fragment long, start long, windows int, lead int"
    anchors = stored(docs.mapInArrow(_anchors(length), schema), "anchors")
    shared = stored(anchors.groupBy("anchor").agg(F.count("*").alias("_n")).where("_n > 1").select("anchor"), "shared")
    shared = stored(anchors.join(shared, "anchor"), "anchors")
    place = F.struct("doc_id", "row_key", "start", "windows", "lead")
    fragments = stored(shared.groupBy("anchor", "fragment").agg(F.min(place).alias("first"), F.count("*").alias("n")), "fragments")

    whole = (F.col("first.row_key") != F.col("row_key")) | (F.col("first.start") != F.col("start"))
    if not keep_first:
        whole |= F.col("n") > 1
    copies = shared.join(fragments.where("n > 1"), ["anchor", "fragment"]).where(whole).select(
        "row_key", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))

    several = stored(fragments.groupBy("anchor").agg(F.count("*").alias("_n")).where("_n > 1"), "several")
    wanted = fragments.join(several, "anchor").select(F.col("first.row_key").alias("row_key"), F.struct(
        "anchor", "first.start", "first.windows", "first.lead", (F.col("_n") > MOST_FRAGMENTS).alias("crowded")).alias("one"))
    wanted = wanted.groupBy("row_key").agg(F.collect_list("one").alias("wanted"))
    cut = stored(docs.select("doc_id", "row_key", "text").join(wanted, "row_key").mapInArrow(_fragments(length), (
        "anchor long, doc_id long, row_key long, start long, windows int, bytes binary, core long, hull long, hashes array<long>")), "fragments")

    by_suffix = cut.where("bytes IS NOT NULL").select("anchor", "doc_id", "row_key", "start", "windows", "bytes").repartition(
        "anchor").sortWithinPartitions("anchor", "doc_id", "row_key", "start")
    by_suffix = by_suffix.mapInArrow(_suffix_repeats(length, keep_first), "row_key long, start long, end long")

    here = F.struct("doc_id", "row_key", "start")
    bins = cut.where("core IS NOT NULL").select("core", "hull", "doc_id", "row_key", "start", "windows", "hashes")
    cores = stored(bins.groupBy("core").agg(F.min(here).alias("a"), F.max(here).alias("b")).where("a <> b").select("core"), "cores")
    bins = stored(bins.join(cores, "core").drop("core"), "bins")
    hulls = bins.groupBy("hull").agg(F.min(here).alias("first"), F.max(here).alias("last"))
    bins = bins.join(hulls, "hull")
    by_bin = bins.where(here != F.col("first") if keep_first else F.col("first") != F.col("last")).select(
        "row_key", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))

    single = bins.where(here == F.col("first")).select(
        "doc_id", "row_key", F.col("start").alias("_from"), F.posexplode("hashes").alias("_k", "hash")).select(
        "doc_id", "row_key", (F.col("_from") + F.col("_k")).alias("start"), "hash")
    known = single.groupBy("hash").agg(F.min(here).alias("first"), F.max(here).alias("last")).where("first <> last")
    by_hash = single.join(known, "hash")
    if keep_first:
        by_hash = by_hash.where(here != F.col("first"))
    by_hash = by_hash.select("row_key", "start", (F.col("start") + length).alias("end"))
    return copies.unionByName(by_suffix).unionByName(by_bin).unionByName(by_hash)


def merge_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal ranges covered by overlapping or touching ranges."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
    return start[new], reach[np.append(new[1:] - 1, len(start) - 1)]


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remaining bytes of each text, with the counts of removed bytes and runs."""
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        spans = batch["spans"].to_pylist()
        left, removed, runs = [], [], []
        for k, some in enumerate(spans):
            text = data[offsets[k]:offsets[k + 1]]
            total = count = 0
            if some:
                start, end = merge_spans(*np.array([(s["start"], s["end"]) for s in some]).T)
                keep = np.ones(len(text), dtype=bool)
                for a, b in zip(start, end):
                    keep[a:b] = False
                text, total, count = text[keep], int((end - start).sum()), len(start)
            left.append(text.tobytes())
            removed.append(total)
            runs.append(count)
        names = [c for c in batch.schema.names if c not in ("text", "spans")]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in names), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
             pa.array(runs, pa.int64()), pa.array(left, pa.binary())],
            [*names, "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """One row per document: (doc_id, row_key, n_bytes, n_removed, n_spans, kept).

    Removes each byte that lies in a ``length``-byte string (of the UTF-8
    text) which also starts elsewhere, in the same document or another one.
    With ``keep_first``, the first occurrence by doc_id and position stays.
    Whether a string repeats is judged on the input, not on what is left.
    ``n_spans`` counts the maximal removed runs and ``kept`` holds the
    remaining bytes, which may cut a character in two.

    A null text counts as empty, and a null doc_id comes first. Rows that repeat both id and text are copies
    of each other; with ``keep_first`` they are treated alike, as one
    document. Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(docs, length, keep_first).groupBy("row_key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    return docs.join(spans, "row_key", "left").mapInArrow(
        _cut_out, "row_key long, doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with later copies of repeated passages cut out of the texts, all columns kept.

    A character is cut if all its bytes lie in removed runs, so texts stay
    valid; a column ``n_chars`` is brought up to date. A document that is left without any word
    goes, unless it had none before.
    """
    rest = [c for c in docs.columns if c != "text"]
    keyed = docs.select(F.struct(*[docs[f"`{c}`"] for c in rest]).alias("rest"), "text",
                        F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key"))
    rows = keyed.select(F.col("rest.doc_id").cast("long").alias("doc_id"), "row_key", "text")
    spans = repeated_spans(rows, length, keep_first=True).groupBy("row_key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = keyed.join(spans, "row_key", "left").select("rest", "text", F.isnull("spans").alias("whole"), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for k, some in enumerate(batch["spans"].to_pylist()):
                if some:
                    texts[k] = cut_text(texts[k], some)
            yield batch.set_column(1, batch.schema.field(1), pa.array(texts, batch.schema.field(1).type)).drop_columns(["spans"])

    out = joined.mapInArrow(cut, joined.drop("spans").schema).where(F.col("whole") | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    out = out.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns])
    return out.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])) if "n_chars" in docs.columns else out


def cut_text(text: str, spans: list[dict]) -> str:
    """``text`` without the characters that lie wholly in the byte ranges ``spans``."""
    data = text.encode()
    start, end = merge_spans(*np.array([(s["start"], s["end"]) for s in spans]).T)
    parts, at = [], 0
    for a, b in zip(start.tolist(), end.tolist()):
        while a < len(data) and data[a] & 0xC0 == 0x80:
            a += 1
        while b < len(data) and data[b] & 0xC0 == 0x80:
            b -= 1
        parts.append(data[at:a])
        at = max(a, b)
    return b"".join([*parts, data[at:]]).decode()


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without any string of 200 bytes that occurs more than once, as a digest."""
    left = remove_repeats(spark.read.parquet(table_path(root, "documents")), length=200, keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
