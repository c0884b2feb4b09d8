"""Toxicity scores from a learned lexicon matched with spelling errors, weighed by context.

The lexicon is a trie of words and word beginnings. A Levenshtein automaton
runs over it: one walk along a word finds every entry within one edit. Hits in
quotation marks or after words such as "said" count apart from direct ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.columns import blocks, id_and_text, staged, strings
from ledgerflow.llm.learning import fit_logistic, remainder, sigmoid, training_sample

#: Labelled documents of each kind that the lexicon and the weights are learned from.
SAMPLE_PER_LABEL = 3000
#: A lexicon term is in at least this many toxic documents, and this many times as common there as in others.
LEAST_DOCUMENTS = 5
LEAST_ODDS = 4
#: Steps of the automaton that are remembered at a time.
REMEMBERED_STEPS = 100_000
#: Entries with fewer letters must match exactly; one edit would turn them into other words.
MIN_FUZZY_LETTERS = 5
#: An edit in the first letter makes another word more often, so it takes a longer entry.
MIN_FIRST_LETTER_EDIT = 6
CONTEXT_WORDS = 12

REPORTING = frozenset("said says called quote quoted wrote word term insult meaning sagte dit dijo".split())
QUOTES = frozenset("\"'“”„«»‘’")
#: A quotation that isn't closed within this many words counts as a stray mark.
QUOTED_WORDS = 60
_QUOTE = re.compile(f"[{''.join(QUOTES)}]")
_EDGES = re.compile(r"^\W+|\W+$")
SCHEMA = "doc_id long, features array<double>"


def plain_word(word: str) -> str:
    """A word in lower case without the marks around it."""
    word = word.lower()
    return word if word.isalpha() else _EDGES.sub("", word)


#: How a state of the automaton got to a node: past a matched beginning, without an edit, by one, by one in the first letter.
BEGUN, EXACT, EDITED, EDITED_FIRST = -1, 0, 1, 2
LEAST_LETTERS = {EXACT: 0, EDITED: MIN_FUZZY_LETTERS, EDITED_FIRST: MIN_FIRST_LETTER_EDIT}


class FuzzyLexicon:
    """Lexicon entries within one edit of a word; an entry that ends in ``*`` stands for every word that begins so.

    States of the automaton are sets of (trie node, how it was reached). They are
    built when first reached and remembered, so most words cost a few lookups.
    """

    def __init__(self, entries: dict[str, float]):
        self.entries = list(entries)
        self.weights = [entries[e] for e in self.entries]
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}  # nodes where a word ends, and those where a beginning does
        self.beginnings: dict[int, int] = {}
        self.longest: list[int] = [0]
        for number, entry in enumerate(self.entries):
            node = 0
            letters = entry.rstrip("*")
            for letter in letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.longest.append(0)
                node = self.children[node][letter]
                self.longest[node] = max(self.longest[node], len(letters) * (entry[-1] != "*"))
            (self.beginnings if entry[-1] == "*" else self.ends)[node] = number
        self.longest[0] = max(self.longest)
        self.start = self._closed({(0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.known: dict[str, tuple[int, int] | None] = {}

    def _edited(self, node: int, target: int) -> set[tuple[int, int]]:
        """`target` as reached by an edit at `node`, if an entry below it is long enough for one."""
        how = EDITED if node else EDITED_FIRST
        return {(target, how)} if self.longest[target] >= LEAST_LETTERS[how] else set()

    def _closed(self, state: set) -> frozenset:
        """Add what is reached by leaving out letters of the entry. Only words, not beginnings, may be misspelled."""
        closed = set(state)
        for node, how in state:
            if how == EXACT:
                closed.update(*(self._edited(node, child) for child in self.children[node].values()))
        return frozenset(closed)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, how in state:
            if how in (BEGUN, EXACT) and node in self.beginnings:
                after.add((node, BEGUN))  # a word beginning stays matched
            if how == BEGUN:
                continue
            if letter in self.children[node]:
                after.add((self.children[node][letter], how))
            if how == EXACT:  # a letter too many, or a wrong one
                after.update(*(self._edited(node, n) for n in (node, *self.children[node].values())))
        return self._closed(after)

    def match(self, word: str) -> tuple[int, int] | None:
        """The entry number and edits of the best match, if any."""
        state = self.start
        for letter in word:
            key = (state, letter)
            if key not in self.steps:
                if len(self.steps) >= REMEMBERED_STEPS:
                    self.steps.clear()
                self.steps[key] = self._step(state, letter)
            state = self.steps[key]
            if not state:
                return None
        hits = [(0, self.beginnings[n]) for n, how in state if how in (BEGUN, EXACT) and n in self.beginnings]
        for node, how in state:
            if how != BEGUN and node in self.ends and len(self.entries[self.ends[node]]) >= LEAST_LETTERS[how]:
                hits.append((int(how != EXACT), self.ends[node]))
        if not hits:
            return None
        edits, entry = min(hits)
        return entry, edits

    def find(self, raw: str) -> tuple[int, int] | None:
        """`match` for a word as it stands in a text, remembered."""
        if raw not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[raw] = self.match(plain_word(raw))
        return self.known[raw]


def quoted_places(words: list[str]) -> set[int]:
    """Places of the words that stand between an opening and a closing quotation mark."""
    inside: set[int] = set()
    opened = None
    for at, word in enumerate(words):
        if _QUOTE.search(word):
            if opened is None and word.lstrip("([")[:1] in QUOTES:
                opened = at
            if opened is not None and word.rstrip(".,;:!?)]")[-1:] in QUOTES and len(word) > 1:
                if at - opened < QUOTED_WORDS:
                    inside.update(range(opened, at + 1))
                opened = None
        if opened is not None and at - opened >= QUOTED_WORDS:
            opened = None
    return inside


def features(text: str, lexicon: FuzzyLexicon) -> list[float]:
    """Direct, misspelled and quoted hits, how dense they are, and the most weight within a few words."""
    words = text.split()
    hits = [(at, hit) for at, hit in enumerate(map(lexicon.find, words)) if hit]
    exact = fuzzy = quoted = 0.0
    kinds, direct, inside = set(), [], quoted_places(words) if hits and _QUOTE.search(text) else set()
    for at, (entry, edits) in hits:
        weight = lexicon.weights[entry]
        before = words[max(0, at - 3) : at]
        if at in inside or words[at][0] in QUOTES or any(plain_word(w) in REPORTING for w in before):
            quoted += weight
            continue
        kinds.add(entry)
        direct.append((at, weight))
        if edits:
            fuzzy += weight
        else:
            exact += weight
    densest = held = 0.0
    begin = 0
    for at, weight in direct:
        held += weight
        while direct[begin][0] < at - CONTEXT_WORDS:
            held -= direct[begin][1]
            begin += 1
        densest = max(densest, held)
    length = math.log1p(len(words))
    share = 100 * (exact + fuzzy) / (len(words) + 20)
    return [math.log1p(exact), math.log1p(fuzzy), math.log1p(quoted), len(kinds), math.log1p(densest), share, length]


def learn_lexicon(examples: DataFrame) -> dict[str, float]:
    """Words and word beginnings that mark toxic documents, with their log-odds. Takes (text, toxic).

    Every term that passes is kept, however many there are; the size of the
    examples bounds them. The log-odds are less one standard error, so that a
    term seen in few documents weighs less.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(counts: dict[int, Counter]) -> pa.RecordBatch:
            terms = list(counts[0].keys() | counts[1].keys())
            columns = [pa.array(terms, pa.string()), *(pa.array([counts[k][t] for t in terms], pa.int64()) for k in (1, 0))]
            return pa.record_batch(columns, ["term", "toxic", "clean"])

        counts = {0: Counter(), 1: Counter()}
        for batch in blocks(batches, "text"):
            for text, toxic in zip(strings(batch["text"]), batch["toxic"].to_pylist(), strict=True):
                words = {w for w in map(plain_word, text.split()) if w}
                counts[toxic].update(words | {f"{w[:k]}*" for w in words for k in range(5, min(len(w), 9))})
            if len(counts[0]) + len(counts[1]) > 200_000:
                yield rows(counts)
                counts = {0: Counter(), 1: Counter()}
        yield rows(counts)

    total = examples.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    n_toxic, n_clean = max(total[0], 1), max(total[1], 1)
    toxic, clean = F.col("toxic") / n_toxic, F.col("clean") / n_clean
    # In a small sample, fewer documents have to do.
    least = min(LEAST_DOCUMENTS, max(3, 0.01 * n_toxic))
    terms = (
        examples.mapInArrow(counted, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= least) & (toxic > LEAST_ODDS * clean))
        .orderBy(F.desc(toxic - 2 * clean), F.col("term").endswith("*"), F.length("term"), "term")
        .collect()
    )
    chosen: dict[str, float] = {}
    said = set()  # beginnings of chosen words, with the words' counts
    for t in terms:
        stem, counts = t["term"].rstrip("*"), (t["toxic"], t["clean"])
        if stem == t["term"]:
            said.update((stem[:k], counts) for k in range(5, len(stem)))
        elif (stem, counts) in said or any(f"{stem[:k]}*" in chosen for k in range(5, len(stem))):
            continue  # it stands for that one word only, or a shorter beginning covers it
        in_toxic, in_clean = t["toxic"] + 0.5, t["clean"] + 0.5
        odds = math.log(in_toxic / n_toxic * n_clean / in_clean) - math.sqrt(1 / in_toxic + 1 / in_clean)
        chosen[t["term"]] = min(max(odds, 0.1), 6.0)
    return chosen


def score(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_label: int = SAMPLE_PER_LABEL
) -> DataFrame:
    """One row (doc_id, held_out, score) per document; score is the chance that it is toxic.

    Learns from at most about `per_label` documents of each label (column
    `toxic`), none of them from the fifth that is held out. Null and empty texts
    score like a text without hits; repeated rows score alike. Without labels of both kinds, every score is 0.
    """
    source = id_and_text(docs, id_col, text_col)
    marks = labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    marks = marks.agg(F.max("toxic").cast("int").alias("toxic")).where(remainder("doc_id", 5) != 0)
    # Written first, the few chosen ids have a known size, so Spark needn't shuffle all texts to find theirs.
    chosen = staged(training_sample(marks, "toxic", per_label), "sample-ids")
    sample = staged(source.join(chosen, "doc_id").select("text", "toxic"), "sample")
    entries = learn_lexicon(sample.select("text", "toxic"))

    def measured(batches: Iterator[pa.RecordBatch], extra: str) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(entries)
        for batch in blocks(batches, "text"):
            found = [features(t, lexicon) for t in strings(batch["text"])]
            yield pa.record_batch([batch[extra], pa.array(found, pa.list_(pa.float64()))], [extra, "features"])

    rows = sample.select("toxic", "text").mapInArrow(
        lambda batches: measured(batches, "toxic"), "toxic int, features array<double>"
    ).collect()
    y = np.array([r["toxic"] for r in rows], float)
    weights = fit_logistic(np.array([r["features"] for r in rows]), y) if 0 < y.sum() < len(y) else None
    if weights is not None:
        # The sample holds more toxic documents than the corpus; the intercept makes up for it.
        share = marks.agg(F.avg("toxic")).first()[0]
        weights[-1] += math.log(share / (1 - share)) - math.log(y.mean() / (1 - y.mean()))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in measured(batches, "doc_id"):
            x = np.array(batch["features"].to_pylist()).reshape(batch.num_rows, -1)
            values = np.zeros(len(x)) if weights is None else sigmoid(x @ weights[:-1] + weights[-1])
            yield pa.record_batch([batch["doc_id"], pa.array(values)], ["doc_id", "score"])

    result = source.mapInArrow(scored, "doc_id long, score double")
    return result.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score")
