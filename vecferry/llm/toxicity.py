"""Toxic documents by the terms they use, misspelled ones included, and by what stands around them.

A lexicon of telling words and word beginnings is learned from labelled texts and kept as a trie.  The
trie runs together with a Levenshtein automaton: reading a word letter by letter follows all terms that
are still within a few edits at once, and most words leave it after two or three letters.  Every use of
a term is then weighed by its surroundings, so that a term which is quoted or reported counts less than
one thrown at somebody; which surroundings speak for which is learned as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log, log1p

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.llm.tables import stored, table

WORD = re.compile(r"[^\W_]+")
QUOTE = re.compile("[\"“”„«»]")
BEGINNINGS = (4, 5, 6, 7)  # letters of the word beginnings that stand for a family of words; written with a hyphen
WINDOW = 4  # words on each side of a term that are its context
REACH = 80  # characters on each side that the context is taken from
FOUND = "array<struct<start:int,word:string,term:string,edits:int,context:array<string>>>"


def allowed_edits(term: str) -> int:
    """Edits at which a word still counts as a misspelling; none for short terms and for beginnings."""
    return 0 if term.endswith("-") or len(term) < 5 else 1 if len(term) < 9 else 2


class TermAutomaton:
    """Finds the lexicon term nearest to a word within the term's allowed edits.

    A state is the set of trie nodes in reach with the edits spent on the way there.  States and their
    moves are worked out when a word first needs them and looked up from then on.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term_at: dict[int, str] = {}
        self.most = [0]  # edits that any term below a node allows
        for term in terms:
            node, edits = 0, allowed_edits(term)
            self.most[0] = max(self.most[0], edits)
            for letter in term.removesuffix("-"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.most.append(0)
                node = self.children[node][letter]
                self.most[node] = max(self.most[node], edits)
            if not self.term_at.get(node, "-").endswith("-"):
                continue  # a whole word tells more than the beginning spelled like it
            self.term_at[node] = term
        self.letters = {letter for node in self.children for letter in node}
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.whole: list[tuple[int, str] | None] = []
        self.begun: list[tuple[int, str] | None] = []
        self.reach: list[dict[int, int]] = []
        self._state({0: 0})

    def _state(self, reach: dict[int, int]) -> int:
        """Number of the state with these nodes; -1 if none is left."""
        todo = list(reach)
        while todo:  # leaving out letters of a term
            node = todo.pop()
            for child in self.children[node].values():
                if reach[node] < self.most[child] and reach.get(child, 99) > reach[node] + 1:
                    reach[child] = reach[node] + 1
                    todo.append(child)
        key = frozenset(reach.items())
        if key not in self.states:
            ends = [(edits, self.term_at[node]) for node, edits in reach.items() if node in self.term_at]
            self.states[key] = len(self.moves) if reach else -1
            if reach:
                self.moves.append({})
                self.reach.append(reach)
                self.whole.append(min((e for e in ends if e[0] <= allowed_edits(e[1])), default=None))
                self.begun.append(min((e for e in ends if e[0] == 0 and e[1].endswith("-")), default=None))
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        known = letter if letter in self.letters else ""  # letters that no term has all lead to the same state
        if known not in self.moves[state]:
            reach: dict[int, int] = {}
            for node, edits in self.reach[state].items():
                steps = [(child, edits + (other != letter)) for other, child in self.children[node].items()]
                for to, spent in [*steps, (node, edits + 1)]:
                    if spent <= self.most[to] and spent < reach.get(to, 99):
                        reach[to] = spent
            self.moves[state][known] = self._state(reach)
        return self.moves[state][known]

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Edits and term for a lower-case word; a word that only begins like a term counts if no whole term fits."""
        state, begun = 0, None
        for letter in word:
            to = self.moves[state].get(letter)
            state = self._move(state, letter) if to is None else to
            if state < 0:
                return begun
            begun = self.begun[state] or begun
        return self.whole[state] or begun


@dataclass
class ToxicityModel:
    """Learned weights: of terms, of words around them, and of a text's features."""

    terms: dict[str, float] = field(default_factory=dict)
    ordinary: set[str] = field(default_factory=set)  # words near a term that harmless texts use
    context: dict[str, float] = field(default_factory=dict)
    weights: tuple[float, ...] = ()
    intercept: float = 0.0

    def features(self, found: list[tuple]) -> list[float]:
        """Strongest use of a term in a text, the sum over its different words, and the logarithm of the number of uses."""
        uses: dict[str, float] = {}
        for _, word, term, edits, around in found:
            marks = [self.context.get(mark, 0.0) for mark in around]
            use = self.terms[term] * (1 - edits / len(term)) + max(0.0, *marks, 0.0) + min(0.0, *marks, 0.0)
            uses[word] = max(use, uses.get(word, use))
        return [max(uses.values(), default=0.0), sum(uses.values()), log1p(len(found))]

    def score(self, found: list[tuple]) -> float:
        logit = self.intercept + sum(w * x for w, x in zip(self.weights, self.features(found)))
        return 1 / (1 + exp(-max(-700.0, min(700.0, logit))))


def surroundings(text: str, start: int, end: int) -> list[str]:
    """Words around a term, each once, and ``"`` if quotation marks stand on both sides."""
    before, after = text[max(0, start - REACH):start], text[end:end + REACH]
    words = {*WORD.findall(before)[-WINDOW:], *WORD.findall(after)[:WINDOW]}
    return sorted(words | {'"'} if QUOTE.search(before) and QUOTE.search(after) else words)


def terms_in(text: str | None, automaton: TermAutomaton, ordinary: set[str]) -> list[tuple]:
    """Every use of a term in a text: place in the lower-cased text, word, term, edits and context."""
    text = (text or "").lower()
    near = {word: hit for word in set(WORD.findall(text)) if (hit := automaton.nearest(word)) and word not in ordinary}
    if not near:
        return []
    return [(m.start(), m[0], near[m[0]][1], near[m[0]][0], surroundings(text, m.start(), m.end()))
            for m in WORD.finditer(text) if m[0] in near]


def judged(text: Column, model: ToxicityModel) -> Column:
    """``score``, ``features`` and the uses of terms ``found`` in a text, as one struct."""

    @F.pandas_udf(f"score double, features array<double>, found {FOUND}")
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = TermAutomaton(list(model.terms))
        for batch in texts:
            found = [terms_in(text, automaton, model.ordinary) for text in batch]
            yield pd.DataFrame({"score": [model.score(f) for f in found], "features": [model.features(f) for f in found],
                                "found": [[dict(zip(("start", "word", "term", "edits", "context"), use)) for use in f]
                                          for f in found]})

    return judge(text)


def telling(counts: DataFrame, toxic: int, harmless: int, errors: float = 2.0, min_factor: float = 3.0) -> DataFrame:
    """``counts`` (n_toxic, n_harmless) with ``weight``, the log ratio of the two rates less its sampling error.

    Rows whose rates do not differ by ``min_factor`` beyond that error are dropped.
    """
    t, h = F.col("n_toxic") + 0.5, F.col("n_harmless") + 0.5
    ratio = F.log(t / h) - F.log(F.lit((toxic + 0.5) / (harmless + 0.5)))
    sure = F.greatest(F.abs(ratio) - errors * F.sqrt(1 / t + 1 / h), F.lit(0.0))
    return counts.withColumn("weight", F.signum(ratio) * sure).where(F.abs("weight") > F.log(F.lit(min_factor)))


def by_label(items: DataFrame, name: str) -> DataFrame:
    return items.groupBy(name).agg(F.count_if("toxic").alias("n_toxic"), F.count_if(~F.col("toxic")).alias("n_harmless"))


def choose_terms(counted: list) -> dict[str, float]:
    """Terms of a lexicon from telling words and beginnings (term, n_toxic, weight).

    A beginning is used only for a family: it must occur in half as many texts again as any one word
    it begins.  It then replaces the words and longer beginnings that tell no more than it does.
    """
    words = [r for r in counted if not r.term.endswith("-")]
    most: dict[str, int] = {}
    for r in words:
        for n in BEGINNINGS:
            most[r.term[:n] + "-"] = max(most.get(r.term[:n] + "-", 0), r.n_toxic)
    chosen: dict[str, float] = {}
    families = [r for r in counted if r.term.endswith("-") and r.n_toxic >= 1.5 * most.get(r.term, 0)]
    for r in sorted(families, key=lambda r: len(r.term)) + words:
        shorter = [chosen.get(r.term[:n] + "-", 0.0) for n in BEGINNINGS if n < len(r.term.removesuffix("-"))]
        if r.weight > max(shorter, default=0.0):
            chosen[r.term] = r.weight
    return chosen


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Model learned from ``labelled`` (text, toxic), a bounded sample; toxic is a boolean.

    Half of the texts give the lexicon, a quarter the weights of contexts, and the last quarter the
    weights of a text's features, so that no step is misled by the fit of the one before.  Without
    telling terms, or with one kind of label only, every text gets the share of toxic texts as its score.
    """
    labelled = stored(without_near_copies(labelled).withColumn("part", F.pmod(F.xxhash64(F.lit(5), "text"), F.lit(4))),
                      "labelled-texts")
    sizes = {(r.part, r.toxic): r["count"] for r in labelled.groupBy("part", "toxic").count().collect()}
    toxic, harmless = (sum(n for (_, t), n in sizes.items() if t is kind) for kind in (True, False))
    model = ToxicityModel(intercept=log((toxic + 0.5) / (harmless + 0.5)))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), 1))
    starts = [F.transform(F.filter("words", lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("-")))
              for n in BEGINNINGS]
    terms = (labelled.where("part < 2").withColumn("words", words)
             .select("toxic", F.explode(F.array_distinct(F.concat("words", *starts))).alias("term")))
    counts = stored(by_label(terms, "term"), "term-counts")
    share = [sizes.get((0, kind), 0) + sizes.get((1, kind), 0) for kind in (True, False)]
    model.terms = choose_terms(telling(counts, *share).where("weight > 0").select("term", "n_toxic", "weight").collect())
    if not model.terms or not all((3, kind) in sizes for kind in (True, False)):
        return ToxicityModel(intercept=model.intercept)
    near = counts.where("n_harmless > 0 and not endswith(term, '-')").select(
        "term", F.get(judged(F.col("term"), model)["found"], 0).alias("hit"))
    model.ordinary = {r.term for r in near.where("hit.edits > 0").select("term").collect()}
    around = labelled.where("part = 2").select("toxic", judged(F.col("text"), model)["found"]["context"].alias("uses"))
    around = around.select("toxic", F.explode(F.array_distinct(F.flatten("uses"))).alias("mark"))
    used = labelled.where("part = 2").where(F.size(judged(F.col("text"), model)["found"]) > 0)
    used = {r.toxic: r["count"] for r in used.groupBy("toxic").count().collect()}
    marks = telling(by_label(around, "mark"), used.get(True, 0), used.get(False, 0))
    model.context = {r.mark: r.weight for r in marks.collect()}
    examples = labelled.where("part = 3").select(
        F.col("toxic").cast("double").alias("label"), array_to_vector(judged(F.col("text"), model)["features"]).alias("features"))
    fitted = LogisticRegression(regParam=0.001).fit(examples)
    model.weights, model.intercept = tuple(fitted.coefficients.tolist()), float(fitted.intercept)
    return model


def without_near_copies(texts: DataFrame, passes: int = 3) -> DataFrame:
    """One text of each group of near copies: those whose smallest hashes of three words in a row agree.

    Words that only a much copied text uses would otherwise look as telling as its terms.  Two texts
    agree in a pass with the share of such runs they have in common.
    """
    words = F.concat(F.array(F.lit(""), F.lit("")), F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), 1))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - 2), lambda i: F.xxhash64(F.slice("words", i, 3)))
    smallest = [F.array_min(F.transform("runs", lambda h, seed=seed: F.xxhash64(h, F.lit(seed)))).alias(f"least{seed}")
                for seed in range(passes)]
    texts = texts.where("text is not null").withColumn("words", words).where("size(words) > 2")
    texts = texts.withColumn("runs", runs).select("text", "toxic", *smallest)
    for seed in range(passes):
        texts = texts.dropDuplicates([f"least{seed}"])
    return texts.select("text", "toxic")


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """``text, toxic`` of labelled documents; at most about ``max_rows`` labels are used, chosen by a hash of their id."""
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    share = min(1.0, max_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, found`` for every row of ``docs`` (doc_id, text).

    ``score`` runs from 0 to 1; ``found`` lists each use of a lexicon term with its place in the
    lower-cased text.  Null and empty texts get the score of a text without terms.  Repeated rows get
    equal scores, other columns are ignored, and an empty table gives an empty result.
    """
    result = docs.select("doc_id", judged(F.col("text"), model).alias("result"))
    return result.select("doc_id", "result.score", "result.found")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels of four fifths of the ids; the rest is held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(labelled_texts(docs, labels.where(~held_out)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_distinct("found.word").alias("terms"))
