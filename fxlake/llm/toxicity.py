"""Toxicity of texts by a weighted grammar over sentences.

Each word is read as a set of marks: insult, threat verb, person, negation, verb of saying
and so on. Finite-state transducers pass over the marks together, in word order. Three of
them tell how far a person, a negation or reported speech reaches. The fourth follows who does what to
whom: a threat needs a threat verb and the person that it is aimed at, in the place where a
sentence has its object ("I will kill you", "ich werde dich töten") or in the passive ("you will be
killed"), so that "kill the process if you are done" is none. Insults and threats add
their weights, scaled by what reaches them. A logistic curve over the sum of a text's weights and its
length gives the score.

Insults are learned: whole words and word beginnings that labelled toxic texts have
far more often than others. So are threat verbs, from words right before a person. The other
word lists are given.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.texts import add_columns, filled, raw, slices

MOST_LABELLED = 20_000
LEAST_TEXTS = 3
LEAST_WEIGHT = 1.5
# A mild insult's weight, as the words of threats have harmless uses too.
THREAT_WEIGHT = 2.0
REMEMBERED_WORDS = 200_000
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_OPENING, _CLOSING = '"“„«', '"”“»'

INSULT, THREAT, TARGET, YOU, OBJECT, WILL, BE, FILL, NEGATION, REPORT, OPEN, CLOSE, PAUSE, END = (1 << i for i in range(14))
# English threat verbs have all regular forms; other words are as listed.
THREAT_VERBS = "kill murder hurt destroy burn beat stab shoot strangle torture slaughter".split()
WORDS = {
    THREAT: "shot beaten töten töte getötet umbringen umgebracht schlagen geschlagen vernichten vernichtet "
    "tuer tué frapper frappé brûler brûlé matar matarte muerto golpear golpearte quemar quemarte",
    TARGET: "you him her them he she they du dich ihr euch sie ihn tu te toi vous il elle ils elles tú vosotros él ella ellos ellas usted",
    YOU: "you you'll du tu tú dich euch toi vous usted",
    # They stand before their verb.
    OBJECT: "dich euch te vous os",
    WILL: "will shall gonna going i'll we'll you'll werde werden wirst vais allons vas voy vamos",
    BE: "be get",
    FILL: "all both each every one of",
    NEGATION: "not no never isn't aren't don't won't nicht kein keine nie pas jamais nunca ni",
    REPORT: "said says wrote quoted called claims sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}


def inflected(verb: str) -> list[str]:
    """The regular forms of an English verb, and some that it may not have."""
    stem = verb.removesuffix("e")
    return [verb, f"{verb}s", *(base + end for base in (stem, verb + verb[-1]) for end in ("ed", "ing", "er"))]


class Scope(NamedTuple):
    """Transducer whose state is how many more words a mark reaches; words within reach have their weight scaled and raised."""

    opens: int
    closes: int
    reach: int
    factor: float
    bonus: float


SCOPES = (
    Scope(TARGET | YOU, PAUSE | END, 4, 1.0, 0.2),
    Scope(NEGATION, PAUSE | END, 4, 0.7, 0.0),
    Scope(REPORT | OPEN, CLOSE | END, 1 << 30, 0.8, 0.0),
)

# Transducer of threats: in each state, the marks that lead to another one. Without such a mark a
# state that waits stays, any other reads the word as the beginning does.
BEGIN, ACT, DEED, MEANT, HELD, SUBJECT, FATE, PASSIVE, THREATENED = range(9)
THREATS = {
    BEGIN: ((THREAT, ACT), (OBJECT, HELD), (YOU, SUBJECT), (WILL, MEANT)),
    ACT: ((YOU, THREATENED), (FILL, ACT)),  # "kill you"
    MEANT: ((THREAT, DEED), (OBJECT, HELD), (YOU, SUBJECT)),
    DEED: ((TARGET, THREATENED), (FILL, DEED)),  # "will kill all of them"
    HELD: ((THREAT, THREATENED),),  # "te voy a matar"
    SUBJECT: ((WILL, FATE),),
    FATE: ((BE, PASSIVE), (THREAT, BEGIN)),
    PASSIVE: ((THREAT, THREATENED),),  # "you will be killed"
}
WAITING = (MEANT, HELD, FATE, PASSIVE)


def next_state(state: int, mark: int) -> int:
    for wanted, to in THREATS[state]:
        if mark & wanted:
            return to
    return state if state in WAITING or state == BEGIN else next_state(BEGIN, mark)


def clause_weight(marks: np.ndarray, weights: np.ndarray, threats: np.ndarray | None = None) -> float:
    """Run all transducers over the clauses of one sentence: each word's marks, its weight as an insult and as a threat."""
    state, verb, total, reach = BEGIN, 0.0, 0.0, [0] * len(SCOPES)
    strong = [THREAT_WEIGHT] * len(marks) if threats is None else threats.tolist()
    for mark, weight, threat in zip(marks.tolist(), weights.tolist(), strong, strict=True):
        reach = [s.reach if mark & s.opens else left for s, left in zip(SCOPES, reach, strict=True)]
        if mark & THREAT:
            verb = threat
        state = next_state(state, mark)
        if state == THREATENED:
            weight, state = weight + verb, BEGIN
        if weight > 0:
            for s, left in zip(SCOPES, reach, strict=True):
                weight = weight * s.factor + s.bonus if left else weight
            total += weight
        if mark & (PAUSE | END):
            state = BEGIN
        reach = [0 if mark & s.closes else max(left - 1, 0) for s, left in zip(SCOPES, reach, strict=True)]
    return total


def word_forms(word: str) -> list[str]:
    """What a word is known by, the most telling first: itself, then its beginnings from long to short."""
    return [f"{word}$", *(word[:n] for n in range(min(len(word), 9), 2, -1))]


def before_person(word: str) -> str:
    """What a word is known by where a person follows it."""
    return f"{word}>"


class Model(NamedTuple):
    """Weights of learned forms, and the curve over (1, log sentence weights, log words)."""

    forms: dict[str, float]
    curve: tuple[float, float, float]


def listed_marks() -> dict[str, int]:
    """Each listed word with all of its marks."""
    marks = dict.fromkeys((form for verb in THREAT_VERBS for form in inflected(verb)), THREAT)
    for mark, listed in WORDS.items():
        for word in listed.split():
            marks[word] = marks.get(word, 0) | mark
    return marks


class Reader:
    """Marks and weights of words, each distinct word looked up once."""

    def __init__(self, forms: dict[str, float]):
        self.forms = forms
        self.marks = listed_marks()
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.mark, self.weight, self.threat = np.zeros(0, np.uint16), np.zeros(0), np.zeros(0)

    def look_up(self, word: bytes) -> tuple[int, float, float]:
        """A word's marks, and its weights as an insult and as a threat verb."""
        text = word.decode("utf-8", "replace").lower().replace("’", "'")
        bare, plain = text.rstrip(".!?;:,)"), text.rstrip(_CLOSING + ")")
        mark = END if plain[-1:] in tuple(".!?") else PAUSE if plain[-1:] in tuple(";:,") else 0
        mark |= OPEN if text[0] in _OPENING else 0
        mark |= CLOSE if plain != text or bare[1:] and bare[-1] in _CLOSING else 0
        weight = threat = 0.0
        for part in _WORD.findall(text):
            own = self.marks.get(part, 0)
            mark |= own
            weight = max([weight, *(self.forms[f] for f in word_forms(part)[:9] if f in self.forms)])
            threat = max(threat, THREAT_WEIGHT if own & THREAT else 0.0, self.forms.get(before_person(part), 0.0))
        return mark | (INSULT if weight else 0) | (THREAT if threat else 0), weight, threat

    def evidence(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Sum of sentence weights and number of words of each text."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        data, at = raw(column)
        whole = data.tobytes()
        words = [whole[a:b].split() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        fresh = list(set().union(*words).difference(self.known))
        if fresh:
            mark, weight, threat = zip(*map(self.look_up, fresh), strict=True)
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh)), strict=True))
            self.mark = np.concatenate([self.mark, np.array(mark, np.uint16)])
            self.weight, self.threat = np.concatenate([self.weight, weight]), np.concatenate([self.threat, threat])
        find, total = self.known.__getitem__, np.zeros(len(words))
        for row, text in enumerate(words):
            which = np.fromiter(map(find, text), np.int64, len(text))
            marks = self.mark[which]
            telling = np.flatnonzero(marks & (INSULT | THREAT))
            if len(telling):
                weights, threats = self.weight[which], self.threat[which]
                ends = np.flatnonzero(marks & END) + 1
                sentences = np.unique(np.searchsorted(ends, telling, "right")).tolist()
                bounds = np.concatenate([[0], ends, [len(text)]]).tolist()
                spans = [slice(bounds[s], bounds[s + 1]) for s in sentences]
                total[row] = sum(clause_weight(marks[s], weights[s], threats[s]) for s in spans)
        return total, np.array([len(w) for w in words], np.float64)


def _curve_inputs(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(evidence)), np.log1p(evidence), np.log1p(n_words)])


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a slight pull to zero."""
    at, pull = np.zeros(x.shape[1]), np.diag([1e-3, 1e-2, 1e-2])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        at = at + np.linalg.solve((x.T * (p * (1 - p))) @ x + pull, x.T @ (y - p) - pull @ at)
    return at


def learn_forms(texts: DataFrame) -> dict[str, float]:
    """Log-odds of word forms that toxic texts have far more often, also of words before a person; texts has text and toxic."""
    people = {word for word, mark in listed_marks().items() if mark & (TARGET | YOU)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            column = filled(batch.column(0))
            for start, end in slices(column):
                labels = batch.column(1).slice(start, end - start).to_pylist()
                for text, toxic in zip(column.slice(start, end - start).to_pylist(), labels, strict=True):
                    words = _WORD.findall(text.lower())
                    aimed = {before_person(w) for w, after in pairwise(words) if after in people}
                    seen[toxic].update({f for w in set(words) for f in word_forms(w)} | aimed | {""})
        forms = list(seen[0].keys() | seen[1].keys())
        columns = [pa.array(forms, pa.string())] + [pa.array([c[f] for f in forms], pa.int64()) for c in seen]
        yield pa.RecordBatch.from_arrays(columns, names=["form", "clean", "toxic"])

    counts = texts.select("text", "toxic").mapInArrow(count, "form string, clean bigint, toxic bigint")
    counts = counts.groupBy("form").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= LEAST_TEXTS)
    rows = counts.where((F.col("form") == "") | (F.col("toxic") * 3 > F.col("clean"))).collect()  # the texts are a bounded sample
    totals = next((r for r in rows if r.form == ""), None)
    if totals is None or not totals.clean:
        return {}
    odds = lambda r: np.log((r.toxic + 0.2) / (totals.toxic + 1)) - np.log((r.clean + 0.2) / (totals.clean + 1)) - 2 / np.sqrt(r.toxic)
    return {r.form: float(odds(r)) for r in rows if r.form and odds(r) >= LEAST_WEIGHT}


def fit(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED, doc_id: str = "doc_id", text: str = "text") -> Model:
    """Learn from at most so many labelled texts, chosen by a hash of their ids.

    Copies of a text count once, with the label that most of them have. Three quarters of the texts teach the word
    forms, the others the curve. Without both kinds of label nothing is toxic.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1)).select(doc_id, "toxic").orderBy(F.xxhash64(doc_id), doc_id).limit(most)
    sample = documents.select(doc_id, F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(chosen), doc_id)
    most_have = (F.avg("toxic") >= 0.5).cast("int").alias("toxic")
    sample = sample.groupBy(F.xxhash64("text").alias("key")).agg(F.any_value("text").alias("text"), most_have).checkpoint()
    teaches = F.pmod("key", F.lit(4)) != 0
    forms = learn_forms(sample.where(teaches))
    seen = add_evidence(sample.where(~teaches), forms, ["toxic", "key"]).orderBy("key").collect()
    y = np.array([r.toxic for r in seen], np.float64)
    if not forms or not 0 < y.sum() < len(y):
        # Too few texts for a curve: one that asks for a few clear insults.
        return Model(forms, (-4.0, 3.0, 0.0))
    x = _curve_inputs(np.array([r.evidence for r in seen]), np.array([r.n_words for r in seen]))
    return Model(forms, tuple(_fit_curve(x, y).tolist()))


def add_evidence(df: DataFrame, forms: dict[str, float], keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add each text's sum of sentence weights and its number of words."""
    sent = df.sparkSession.sparkContext.broadcast(forms)

    def kernel(column: pa.Array) -> list[pa.Array]:
        if _readers.get("forms") is not sent.value:
            _readers.update(forms=sent.value, reader=Reader(sent.value))
        return [pa.array(x) for x in _readers["reader"].evidence(column)]

    return add_columns(df, text, "evidence double, n_words double", kernel, keep, forget_readers)


_readers: dict = {}


def forget_readers() -> None:
    """Free the readers of this Python worker."""
    _readers.clear()


def score(df: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None, name: str = "score") -> DataFrame:
    """Add the toxicity of every whole text, from 0 to 1; null counts as empty."""
    found = add_evidence(df, model.forms, keep, text)
    a, b, c = model.curve
    value = 1 / (1 + F.exp(-(a + b * F.log1p("evidence") + c * F.log1p("n_words"))))
    return found.withColumn(name, value).drop("evidence", "n_words")
