"""Group spelling variants: words of a corpus that are one edit apart.

Candidates come from FM-indexes over the vocabulary, searched from both ends. Of
a word with one edit, one half stays as it is. The search matches the word's second half
exactly, from its end, and then extends over the first half, where it may insert, delete
or replace one code point; every step narrows an interval of suffix ranks. For edits
in the second half the same is done with all words reversed.

A half that stays also says where to look: words are dealt to indexes by their length and
their last code points, so that each word visits one index for each length that its
variants can have, and no index holds more than a share of the vocabulary.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.groups import map_groups
from fxlake.llm.texts import ranges
from fxlake.session import ensure_checkpoint_dir

LEAST_LENGTH = 5
LEAST_COUNT = 3
# A form is a near word that is so many times as frequent.
FORM_RATIO = 2
INDEX_WORDS = 20_000
NO_LETTERS = r"[^A-Za-zÀ-ÿ]+"
NEAR = "word string, n_near bigint, form_n bigint, form string"


def runs(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every run of letters of every whole text, with A-Z in lower case; null has none."""
    source = F.col(text)
    lower = F.when(F.octet_length(source) == F.char_length(source), F.lower(source)).otherwise(
        F.translate(source, string.ascii_uppercase, string.ascii_lowercase)
    )
    found = F.explode(F.split(lower, NO_LETTERS)).alias("run")
    return documents.select(*keep, found).where("run != ''")


def vocabulary(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Distinct words of some length with their counts (n), leaving out rare ones. ``words`` has a column word."""
    long_enough = words.where(F.char_length("word") >= least_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


class Index:
    """FM-index over words, each followed by a mark that sorts before all letters.

    Suffixes are sorted up to their word's mark; equal ones stay in text order. Row
    intervals are half-open.
    """

    def __init__(self, letters: np.ndarray, start: np.ndarray):
        """letters: code points of all words one after another, 1 or more; start: where each begins, and the end."""
        size = np.diff(start)
        n = len(letters) + len(size)
        ends = start[1:] + np.arange(len(size))
        text = np.zeros(n, np.int64)
        inside = np.ones(n, bool)
        inside[ends] = False
        text[inside] = letters
        begins = start[:-1] + np.arange(len(size))
        # Rank suffixes by 1, 2, 4, ... characters; what follows a mark does not count.
        left = np.repeat(ends, size + 1) - np.arange(n)
        rank, width = text, 1
        while width <= size.max(initial=0):
            after = np.zeros(n, np.int64)
            far = np.flatnonzero(left >= width)
            after[far] = rank[far + width] + 1
            rank = np.unique(rank * (rank.max() + 2) + after, return_inverse=True)[1]
            width *= 2
        order = np.argsort(rank, kind="stable")
        self.rows, self.n_words = n, len(size)
        self.before = np.where(order > 0, text[order - 1], 0)
        self.letters = np.unique(letters)
        # Rows by the letter before them: the place of (letter, row) is the row of the suffix that is one letter longer.
        self.steps = np.sort(self.before * n + np.arange(n))
        word_at = np.full(n, -1)
        word_at[begins] = np.arange(len(size))
        whole = word_at[order]
        self.wholes = np.concatenate([[0], np.cumsum(whole >= 0)])
        self.word = whole[whole >= 0]

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the suffixes that have one more letter in front."""
        at = letter * self.rows
        return np.searchsorted(self.steps, at + low), np.searchsorted(self.steps, at + high)

    def branch(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each interval's place with each letter that can stand in front of it: of a wide one, all letters."""
        wide = high - low > len(self.letters)
        rows, ends = ranges(np.where(wide, 0, low), np.where(wide, 0, high))
        letters = self.before[rows]
        place = np.repeat(np.arange(len(low)), np.diff(ends))
        one = np.unique(place[letters > 0] * (1 << 21) + letters[letters > 0])
        some = np.flatnonzero(wide)
        place = np.concatenate([one >> 21, np.repeat(some, len(self.letters))])
        return place, np.concatenate([one & ((1 << 21) - 1), np.tile(self.letters, len(some))])


class Search(NamedTuple):
    """Searches under way: the query, how many of its first letters are left to match, and an interval."""

    query: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at(self, which: np.ndarray) -> Search:
        return Search(*(x[which] for x in self))


def _join(parts: list[Search]) -> Search:
    return Search(*(np.concatenate(x) for x in zip(*parts, strict=True)))


def near_words(
    index: Index, letters: np.ndarray, start: np.ndarray, half: np.ndarray, longer: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and an indexed word that is one edit away, within the query's first half.

    letters and start hold the queries as the index has its words; half is how many
    letters the first half has. ``longer`` is the edit: 1 for a letter more than in the
    query, -1 for one less, 0 for another one.
    """

    def exact(now: Search) -> Search:
        """Put the query's next letter in front; drop searches that nothing matches."""
        low, high = index.extend(now.low, now.high, letters[start[now.query] + now.left - 1])
        return Search(now.query, now.left - 1, low, high).at(low < high)

    def to(now: Search, end: np.ndarray) -> Search:
        """Match letters exactly until only so many are left of each query."""
        done = []
        while len(now.query):
            over = now.left == end[now.query]
            done.append(now.at(over))
            now = exact(now.at(~over))
        return _join(done) if done else now

    n = len(half)
    now = to(Search(np.arange(n), np.diff(start), np.zeros(n, np.int64), np.full(n, index.n_words)), half)
    edited = [now.at(slice(0))]
    while len(now.query):
        kind = longer[now.query]
        open_ = now.at((kind == 1) | (kind == 0) & (now.left > 0))
        place, letter = index.branch(open_.low, open_.high)
        changed = open_.at(place)
        more = longer[changed.query] == 1
        other = more | (letter != letters[start[changed.query] + changed.left - 1])
        changed, letter, more = changed.at(other), letter[other], more[other]
        low, high = index.extend(changed.low, changed.high, letter)
        edited.append(Search(changed.query, changed.left - ~more, low, high).at(low < high))
        less = now.at((kind == -1) & (now.left > 0))
        edited.append(less._replace(left=less.left - 1))
        now = exact(now.at(now.left > 0))
    now = to(_join(edited), np.zeros(n, np.int64))
    first, last = index.wholes[now.low], index.wholes[now.high]
    hits = first < last  # one at most, as words are distinct
    pairs = np.unique(now.query[hits] * index.n_words + index.word[first[hits]])
    return pairs // index.n_words, pairs % index.n_words


def _letters(words: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    texts = words.to_pylist()
    start = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.int64), start


def _same_start(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], i: np.ndarray, j: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Whether words i of a and words j of b, that have so many letters, begin with the same n."""
    left, ends = ranges(a[1][i], a[1][i] + n)
    right, _ = ranges(b[1][j], b[1][j] + n)
    equal = np.concatenate([[0], np.cumsum(a[0][left] == b[0][right])])
    return np.diff(equal[ends]) == n


def _search(group: pa.Table) -> list[np.ndarray] | None:
    """Near words of the queries among the words that one index holds."""
    made = []
    for reverse in (False, True):
        rows = group.filter(pc.equal(group["reverse"], reverse))
        held, asked = (rows.filter(pc.equal(pc.is_null(rows["longer"]), x)) for x in (True, False))
        if not len(held) or not len(asked):
            continue
        words, queries = _letters(held["text"]), _letters(asked["text"])
        size = np.diff(queries[1])
        half = size // 2 if reverse else size - size // 2  # the middle letter counts once
        query, word = near_words(Index(*words), *queries, half, np.asarray(asked["longer"]).astype(np.int64))
        if reverse:
            # Where the edit can be said to lie in either half, the other direction has found the pair.
            new = ~_same_start(queries, words, query, word, size[query] // 2)
            query, word = query[new], word[new]
        if not len(query):
            continue
        n, texts = np.asarray(held["n"]), held["word"].to_pylist()
        place = np.empty(len(texts), np.int64)
        place[sorted(range(len(texts)), key=texts.__getitem__)] = np.arange(len(texts))
        ranked = np.lexsort([place[word], -n[word], query])
        query, word = query[ranked], word[ranked]
        first = np.flatnonzero(np.diff(query, prepend=-1))
        count = np.diff(np.append(first, len(query)))
        best = word[first]
        forms = np.array([texts[i] for i in best], object)
        made.append([np.array(asked["word"].take(pa.array(query[first])).to_pylist(), object), count, n[best], forms])
    return [np.concatenate(c) for c in zip(*made, strict=True)] if made else None


def nearest_forms(words: DataFrame) -> DataFrame:
    """For each distinct word that has near ones: how many, and the most frequent of them with its count.

    ``words`` has the columns word and n. Of equally frequent near words the first in code-point order counts.
    """
    spark = words.sparkSession
    indexes = max(int(spark.conf.get("spark.sql.shuffle.partitions")), words.count() * 2 // INDEX_WORDS)
    length = F.char_length("text")
    both = F.explode(F.array(*[F.struct(F.lit(r).alias("reverse"), t.alias("text")) for r, t in ((False, F.col("word")), (True, F.reverse("word")))]))
    ways = words.select("word", "n", both.alias("way")).select("word", "n", "way.*")
    # As an indexed word (longer is null), and as a query for words of each length.
    roles = F.explode(F.array(*[F.lit(x).cast("int") for x in (None, -1, 0, 1)]))
    rows = ways.select("*", roles.alias("longer")).withColumn("length", length + F.coalesce("longer", F.lit(0)))
    # So many last letters stay as they are, whichever of both words is the longer one.
    tail = F.expr("right(text, (length - if(reverse, 0, 1)) div 2)")
    dealt = rows.select(F.pmod(F.xxhash64("reverse", "length", tail), F.lit(indexes)).alias("index"), "reverse", "longer", "text", "word", "n")
    found = map_groups(dealt, "index", _search, NEAR)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")
    )


def roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to. ``forms`` has word and form, without loops.

    Each round doubles how far a word looks, so there are as many rounds as the longest way has binary digits.
    """
    ahead = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        ahead = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return ahead


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Each word's form, and the root that forms lead to.

    ``words`` has distinct words with their counts (word, n). Two words are near if one
    inserted, deleted or replaced code point makes one the other. A word's form is its most frequent near word
    if that is at least ``ratio`` (over 1) times as frequent. Returns word, form, root, n, n_near and form_n; a word
    without a form is its own root. An empty vocabulary gives an empty table.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    near = nearest_forms(words).withColumnRenamed("form", "best").withColumnRenamed("form_n", "best_n")
    has_form: Column = F.col("best_n") >= F.col("n") * ratio
    known = words.join(near, "word", "left").select(
        "word",
        F.when(has_form, F.col("best")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(has_form, F.col("best_n")).alias("form_n"),
    ).checkpoint()
    led = roots(known.where(F.col("form").isNotNull()))
    return known.join(led, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variants(documents: DataFrame, text: str = "text", ratio: int = FORM_RATIO) -> DataFrame:
    """Spelling variants among the words of all texts: runs of letters, of some length and frequency (see ``group_variants``)."""
    return group_variants(vocabulary(runs(documents, text).withColumnRenamed("run", "word")), ratio)
