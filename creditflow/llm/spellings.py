"""Group spelling variants: rare words that are one edit away from a frequent one.

Two words are near if they differ by exactly one inserted, deleted or replaced
character.  A word's form is the most frequent word near it, if that is several
times as frequent; following forms leads to the root of its group.

Near words share a half: whatever the edit, all before or all behind the middle
is equal.  So the vocabulary is dealt into families of equal halves, and larger
families again by halves of what is left.  Each family is sorted and scanned with
an edit matrix that is three cells wide.  Words with a common prefix share its
rows, and a range of words is left as soon as its prefix is over one edit away.

Defined cases: null and empty texts have no words; texts and words of any length
are read whole; repeated rows count again; an empty table gives an empty result;
other columns, whatever their names, are ignored; of equally frequent near words
the first in code-point order is the form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.scratch import stored

#: A word is a run of letters; texts are read in pieces of about this many characters.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
PIECE = 1 << 20

#: Families of more words than this are dealt further.
LARGEST_FAMILY = 20_000

#: So many words are compared with their families at a time.
WORDS_AT_ONCE = 4096


def letter_runs(text: str) -> Iterator[list[str]]:
    """The words of a text, piece by piece; no piece ends inside a word."""
    start = 0
    while start < len(text):
        rest = LETTERS.match(text, start + PIECE)
        end = rest.end() if rest else start + PIECE
        yield LETTERS.findall(text, start, end)
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in pc.ascii_lower(pc.fill_null(batch.column(0), "")):
            for words in letter_runs(text.as_py()):
                counts.update(words)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n`` of ``docs (text, ...)``: words with A-Z in lower case and how often they occur."""
    return (
        docs.select(F.col("text").cast("string"))
        .mapInArrow(_count, "word string, n long")
        .where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )


def _halves(words: DataFrame) -> DataFrame:
    """Deal every row into the family with an equal first half and that with an equal second half.

    ``shorter`` is the length of the shorter word of the pairs to be found,
    ``head`` and ``tail`` how many characters are known to be equal.  Pairs that
    share ``below`` characters or more at the start are found in another family.
    """
    between = F.col("shorter") - F.col("head") - F.col("tail")
    middle = (F.col("head") + F.ceil(between / 2)).cast("int")
    sides = F.array(
        F.struct(middle.alias("head"), F.col("tail"), F.col("below")),
        F.struct(F.col("head"), (F.col("tail") + F.floor(between / 2)).cast("int").alias("tail"), F.least("below", middle).alias("below")),
    )
    return words.select("word", "n", "shorter", F.explode(sides).alias("side")).select("word", "n", "shorter", "side.*")


def _families(counts: DataFrame, largest: int) -> DataFrame:
    """Every word in the families in which its near words are."""
    start = counts.select(
        "word",
        "n",
        F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("shorter"),
        F.lit(0).alias("head"),
        F.lit(0).alias("tail"),
        F.lit((1 << 31) - 1).alias("below"),
    )
    key = F.concat(F.left("word", F.col("head")), F.right("word", F.col("tail")))
    family = F.concat_ws(" ", "shorter", "head", "tail", key)
    dealt, left = None, start
    while True:
        left = stored(_halves(left).withColumn("family", family), "families")
        # One different character is left: alphabets bound these families.
        large = left.where("shorter - head - tail > 1").groupBy("family").count().where(F.col("count") > largest).select("family")
        large = stored(large, "large-families")
        if large.isEmpty():
            return left if dealt is None else dealt.unionByName(left)
        done = left.join(large, "family", "left_anti")
        dealt = done if dealt is None else dealt.unionByName(done)
        left = left.join(large, "family", "left_semi")


def _whole_families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by their first column in batches that split no family."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < WORDS_AT_ONCE:
            continue
        rows = pa.concat_batches(held)
        cut = pc.index(rows.column(0), rows.column(0)[-1]).as_py()
        if cut:
            yield rows.slice(0, cut)
        held = [rows.slice(cut)]
    if held:
        yield pa.concat_batches(held)


class _SortedWords:
    """Sorted words of one or more families, with the prefix that each shares with the word before."""

    def __init__(self, words: list[str], first: np.ndarray):
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        # A zero before, between and behind the words keeps every look-up inside.
        self.codes = np.frombuffer(("\0" + "\0".join(words) + "\0\0").encode("utf-32-le"), dtype="<u4")
        self.start = np.cumsum(self.length + 1) - self.length
        self.shared = np.where(first, -1, 0)
        same, depth = np.flatnonzero(~first), 0
        while len(same):
            same = same[np.minimum(self.length[same], self.length[same - 1]) > depth]
            same = same[self.codes[self.start[same] + depth] == self.codes[self.start[same - 1] + depth]]
            depth += 1
            self.shared[same] = depth

    def near(self, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (asking word, word of its family) that are exactly one edit apart.

        Words of a family are as long as the asking ones or one longer.
        """
        # A node is a distinct prefix, named by its first word; all sorted words are scanned column by column.
        nodes = np.flatnonzero(self.shared < 0)
        node, asks = np.searchsorted(nodes, asking, side="right") - 1, asking
        # Edits between the prefix and the asking word's first depth - 1, depth and depth + 1 characters; 2 means too many.
        shorter, equal, longer = np.full(len(asks), 2, np.int8), np.zeros(len(asks), np.int8), np.ones(len(asks), np.int8)
        found, depth = [(asks[:0], asks[:0])], 0
        while len(asks):
            depth += 1
            below = np.flatnonzero((self.shared < depth) & (self.length >= depth))
            edges = np.searchsorted(below, np.append(nodes, len(self.length)))
            children = np.diff(edges)[node]
            pair = np.repeat(np.arange(len(asks)), children)
            node = np.arange(len(pair)) - np.repeat(np.cumsum(children) - children, children) + edges[node[pair]]
            asks, nodes = asks[pair], below
            letter, at = self.codes[self.start[nodes[node]] + depth - 1], self.start[asks] + depth - 1
            # Look-ups past a word's end are discarded by its length below.
            other = lambda step: (self.codes[np.minimum(at + step, len(self.codes) - 1)] != letter).astype(np.int8)
            before = shorter[pair], equal[pair], longer[pair]
            shorter = np.minimum(before[0] + other(-1), before[1] + 1)
            equal = np.minimum(np.minimum(before[1] + other(0), before[2] + 1), shorter + 1)
            equal[self.length[asks] < depth] = 2
            longer = np.minimum(before[2] + other(1), equal + 1)
            longer[self.length[asks] <= depth] = 2
            ends = self.length[nodes[node]] == depth
            edits = np.where(self.length[asks] == depth, equal, np.where(self.length[asks] == depth - 1, shorter, 2))
            hit = ends & (edits == 1)
            found.append((asks[hit], nodes[node[hit]]))
            alive = np.minimum(np.minimum(shorter, equal), longer) < 2
            node, asks, shorter, equal, longer = node[alive], asks[alive], shorter[alive], equal[alive], longer[alive]
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _common_start(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and family: how many words are near it, and the most frequent of them."""
    for rows in _whole_families(batches):
        family, middles, words, counts, shorter, below = (rows.column(i).to_numpy(zero_copy_only=False) for i in range(6))
        first = np.append(True, family[1:] != family[:-1])
        in_order = _SortedWords(middles.tolist(), first)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        asking = np.flatnonzero(lengths == shorter)
        # Rank 0 is the most frequent word, the first of equally frequent ones.
        by_rank = np.lexsort((words.astype(str), -counts)) if len(words) else np.empty(0, np.int64)
        rank = np.empty(len(words), np.int64)
        rank[by_rank] = np.arange(len(words))
        n_near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
        for part in range(0, len(asking), WORDS_AT_ONCE):
            a, b = in_order.near(asking[part : part + WORDS_AT_ONCE])
            here = np.fromiter((_common_start(words[i], words[j]) < below[i] for i, j in zip(a, b)), bool, len(a))
            a, b = a[here], b[here]
            back = lengths[b] > lengths[a]
            a, b = np.append(a, b[back]), np.append(b, a[back])
            np.add.at(n_near, a, 1)
            np.minimum.at(best, a, rank[b])
        some = np.flatnonzero(n_near)
        near = by_rank[best[some]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(words[some], pa.string()), pa.array(n_near[some]), pa.array(words[near], pa.string()), pa.array(counts[near], pa.int64())],
            names=["word", "n_near", "near", "near_n"],
        )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` of ``forms (word, form)``; each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_forms(counts: DataFrame, times: int = 5, largest_family: int = LARGEST_FAMILY) -> DataFrame:
    """The frequent form of every word of ``counts (word, n)``, whose words are distinct.

    Returns ``word, form, root, n, n_near, form_n``: ``form`` is the most frequent
    near word if it occurs at least ``times`` as often, else null; ``root`` is the
    last form on the way from form to form.
    """
    spark = counts.sparkSession
    counts = stored(counts.select("word", "n"), "vocabulary")
    middle = F.substring("word", F.col("head") + 1, F.length("word") - F.col("head") - F.col("tail"))
    # A given number of partitions: few bytes mean much work here.
    partials = (
        _families(counts, largest_family)
        .select("family", middle.alias("middle"), "word", "n", "shorter", "below")
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "family")
        .sortWithinPartitions("family", "middle")
        .mapInArrow(_near_words, "word string, n_near long, near string, near_n long")
        .select("word", F.lit(None).cast("long").alias("n"), "n_near", F.struct((-F.col("near_n")).alias("less"), "near").alias("best"))
    )
    every = counts.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<less: long, near: string>").alias("best"))
    joined = every.unionByName(partials).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    frequent = -F.col("best.less") >= F.col("n") * times
    forms = stored(
        joined.select(
            "word",
            "n",
            "n_near",
            F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    return forms.join(_roots(forms.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
