"""Spelling variants of a vocabulary, each led back to the form in common use.

Two words are near if one inserted, deleted or replaced code point turns one
into the other.  Near words agree in their first or in their last half, so a
word meets only words that share one of its halves.

Within such a group an index holds, for every position and letter, a bit set
over the words.  A word is matched against all others at once: one set keeps
the words that agree with it so far, two more those with exactly one replaced
or one extra letter.  Reading the next letter updates each set with the bit
sets of that letter at the same position or at the one after it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

TOGETHER = 4096
AT_ONCE = 512
DISTINCT = 200_000
#: Latin-1 letters (with the signs between them) in lower case where they are A to Z; white space for all other codes.
LETTERS = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """The words of ``text`` in order, as Latin-1 bytes: runs of A to Z in either case and U+00C0 to U+00FF; A to Z lower-cased."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def _counted(batches: Iterator[pa.RecordBatch], least_length: int) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        kept = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= least_length]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    counts = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(words_of(text.as_py() or ""))
            if len(counts) > DISTINCT:
                yield rows()
                counts = Counter()
    yield rows()


def word_counts(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``(word, n)`` for the words of the whole texts of ``docs`` that are long and frequent enough.

    Null texts hold no words; repeated rows count again.
    """
    found = docs.select("text").mapInArrow(partial(_counted, least_length=least_length), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_pairs(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all near words ``(a, b)`` where ``a`` has ``size`` letters and ``b`` as many or one more.

    ``codes`` holds a distinct word of one of these two lengths per row, filled
    up with zeros.  Pairs of equal length come in both orders.
    """
    letters, own = np.unique(codes, return_inverse=True)
    own = own.reshape(codes.shape)
    wide = -len(codes) % 64

    def bits(flags: np.ndarray) -> np.ndarray:
        return np.packbits(np.pad(flags, [(0, 0), (0, wide)]), axis=1, bitorder="little").view(np.uint64)

    index = [bits(own[:, i] == np.arange(len(letters))[:, None]) for i in range(size + 1)]
    longer = bits(codes[None, :, size] != 0)
    short = np.flatnonzero(codes[:, size] == 0)
    found = []
    for at in range(0, len(short), AT_ONCE):
        asked = short[at : at + AT_ONCE]
        same = np.full((len(asked), index[0].shape[1]), ~np.uint64(0))
        replaced, extra = np.zeros_like(same), np.zeros_like(same)
        for i in range(size):
            letter = own[asked, i]
            here = index[i][letter]
            extra = (extra | same) & index[i + 1][letter]
            replaced = (replaced & here) | (same & ~here)
            same &= here
        near = (replaced & ~longer) | ((extra | same) & longer)
        row, word = np.nonzero(near)
        which, bit = np.nonzero(np.unpackbits(near[row, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        place = word[which] * 64 + bit
        real = place < len(codes)
        found.append((asked[row[which]][real], place[real]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, int),) * 2


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a group: how many near words it has there, and the most frequent of them."""
    for rows in _grouped(batches):
        size = rows.column(0)[0].as_py()
        words = np.array(rows.column(4).to_pylist(), f"U{size + 1}")
        n = rows.column(5).to_numpy()
        order = np.lexsort((words, -n))  # so that the first near word is the form
        words, n, (group, last_half, part) = words[order], n[order], (rows.column(k).to_numpy(zero_copy_only=False)[order] for k in (1, 2, 3))
        codes = words.view(np.uint32).reshape(len(words), size + 1)
        a, b = near_pairs(codes, size)
        one_part = part < 0
        valid = (group[a] == group[b]) & (one_part[a] | (part[a] != part[b]))
        a, b = a[valid], b[valid]
        # Words that share both halves meet in the group of the first one.
        again = last_half[a] & (codes[a, : size // 2] == codes[b, : size // 2]).all(axis=1)
        a, b = a[~again], b[~again]
        extra = codes[b, size] != 0
        a, b = np.r_[a, b[extra]], np.r_[b, a[extra]]
        near, best = np.bincount(a, minlength=len(words)), np.full(len(words), len(words))
        np.minimum.at(best, a, b)
        own = np.flatnonzero(near)
        form = pa.StructArray.from_arrays([pa.array(-n[best[own]]), pa.array(words[best[own]].tolist(), pa.string())], ["n", "word"])
        yield pa.RecordBatch.from_arrays([pa.array(words[own].tolist(), pa.string()), pa.array(near[own]), form], ["word", "near", "form"])


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole groups, as many together as fill the bit sets well, all of one size; ``batches`` are sorted by size and group."""
    held = None
    for batch in batches:
        held = pa.concat_batches([held, batch]) if held else batch
        size, group = (held.column(k).to_numpy() for k in (0, 1))
        start = 0
        for end in (np.flatnonzero((group[1:] != group[:-1]) | (size[1:] != size[:-1])) + 1).tolist():
            if size[end] != size[start] or (end - start) * max(size[start], 64) >= TOGETHER * 64:
                yield held.slice(start, end - start)
                start = end
        held = held.slice(start)
    if held and held.num_rows:
        yield from (held.slice(a, b - a) for a, b in pairwise([0, *(np.flatnonzero(np.diff(held.column(0).to_numpy())) + 1).tolist(), held.num_rows]))


def _halves(words: DataFrame) -> DataFrame:
    """Each word under its first and last half, as the shorter or equal and as the longer word of a pair."""
    sizes = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size"))
    first = F.floor(F.col("size") / 2).cast("int")
    halves = F.array(F.struct(F.lit(False).alias("last_half"), F.left("word", first).alias("half")),
                     F.struct(F.lit(True).alias("last_half"), F.right("word", F.col("size") - first).alias("half")))
    return sizes.select("size", F.inline(halves), "word", "n").withColumn("group", F.xxhash64("size", "last_half", "half")).drop("half")


def variants(words: DataFrame, ratio: float = 2) -> DataFrame:
    """``words (word, n)`` with each word's ``form``, ``root``, ``n_near`` and ``form_n``.

    ``form`` is the most frequent near word (of equals the first in code-point
    order) if it is at least ``ratio`` times as frequent, with ``form_n``
    occurrences; else both are null.  ``root`` is the end of the chain of forms
    that starts at the word, itself if it has none.  ``n_near`` counts all near
    words.  Words must be distinct; null and empty ones are left out.

    Groups too large for one set of bits are dealt into parts, and every two
    parts meet in a group of their own.
    """
    words = stored(words.where("word != ''").select("word", F.col("n").cast("long")), "words")
    halves = stored(_halves(words), "halves")
    parts = F.ceil(F.count("*") * F.greatest(F.first("size"), F.lit(64)) / (64 * TOGETHER)).cast("int")
    crowded = halves.groupBy("group").agg(parts.alias("parts")).where("parts > 1")
    dealt = halves.join(crowded, "group", "left").withColumn("own", F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1))))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    pair = F.when(F.col("parts").isNotNull(), F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))).otherwise(F.col("group"))
    dealt = dealt.select("size", pair.alias("group"), "last_half", F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).cast("long").alias("part"), "word", "n")
    found = dealt.repartition("size", "group").sortWithinPartitions("size", "group").mapInArrow(
        _near_words, "word string, near long, form struct<n: long, word: string>")
    found = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("form").alias("_form"))
    common = -F.col("_form.n") >= ratio * F.col("n")
    found = stored(words.join(found, "word", "left").select(
        "word", F.when(common, F.col("_form.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("_form.n")).alias("form_n")), "forms")
    return found.join(_roots(found.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame) -> DataFrame:
    """The end of the chain of each ``(word, root)``; every pass doubles the steps taken."""
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        links = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return links
