"""Group spelling variants: words that differ by one letter, with the more common form of each.

Near words are found by composing finite-state machines: a minimal acceptor of
the vocabulary, a transducer that makes one edit, and the acceptor again.  What
the composition accepts are the pairs of words one edit apart.

The vocabulary is dealt out by the state that the first half of a word leads
to.  An edit leaves one half of a word as it was, so each pair meets in the
part of its common beginning, or, read backwards, of its common end.  A part
holds only the words of one length and the next that share half their letters,
and each part is composed by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.plans.tables import work_dir

#: Letters of words: Latin ones, with those of the Latin-1 range.
LETTERS = "A-Za-zÀ-ÿ"
#: Different words that a task counts before it passes the counts on.
HELD_WORDS = 500_000


class Acceptor:
    """The minimal deterministic acceptor of sorted, distinct words.  States from which the same endings lead on are one."""

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.register: dict[tuple, int] = {}
        open_: list[tuple[dict[str, int], bool]] = [({}, False)]  # the states along the last word
        last = ""
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            self._close(open_, last, shared)
            open_.extend(({}, False) for _ in range(len(word) - shared))
            open_[-1] = (open_[-1][0], True)
            last = word
        self._close(open_, last, 0)
        self.start = self._state(*open_[0])

    def _close(self, open_: list, last: str, depth: int) -> None:
        while len(open_) > depth + 1:
            state = self._state(*open_.pop())
            open_[-1][0][last[len(open_) - 1]] = state

    def _state(self, arcs: dict[str, int], final: bool) -> int:
        key = (final, *arcs.items())
        if key not in self.register:
            self.register[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
        return self.register[key]

    def common(self, p: int, q: int, but: str = "") -> Iterator[str]:
        """The endings that are accepted from both states and don't begin with ``but``."""
        stack = [(p, q, "")]
        while stack:
            p, q, text = stack.pop()
            if self.final[p] and self.final[q]:
                yield text
            other = self.arcs[q]
            for letter, state in self.arcs[p].items():
                if letter in other and (text or letter != but):
                    stack.append((state, other[letter], text + letter))

    def one_edit_apart(self) -> Iterator[tuple[str, str]]:
        """Every pair of words with one letter replaced, or left out of the second.

        The edit stands where the two words first differ, so each pair comes once.
        """
        stack = [(self.start, "")]
        while stack:
            state, text = stack.pop()
            arcs = list(self.arcs[state].items())
            for i, (letter, after) in enumerate(arcs):
                stack.append((after, text + letter))
                for ending in self.common(after, state, but=letter):
                    yield text + letter + ending, text + ending
                for other, beside in arcs[i + 1 :]:
                    for ending in self.common(after, beside):
                        yield text + letter + ending, text + other + ending


def count_words(documents: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """(word, n): the words of all texts, A-Z as a-z, with how often they occur."""
    pattern = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Counter[str] = Counter()
        part = lambda: pa.RecordBatch.from_pydict({"word": pa.array(known.keys(), pa.string()), "n": pa.array(known.values(), pa.int64())})
        for batch in batches:
            for text in batch["text"]:
                # Of bytes, lower() changes A-Z alone.
                known.update(pattern.findall((text.as_py() or "").encode().lower().decode()))
                if len(known) > HELD_WORDS:
                    yield part()
                    known.clear()
        yield part()

    counts = documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_count)


def near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n_near, near_n, near) for the words of each part: how many near words it has there, and the most common one.

    Entries (length, backwards, letters, n) come in order; a part is a run of
    them with the first ``length // 2`` letters in common.
    """

    def found(length: int, backwards: bool, counts: dict[str, int]) -> Iterator[tuple[str, int, int, str]]:
        half, near = length // 2, {}
        for pair in Acceptor([letters[half:] for letters in counts]).one_edit_apart():
            if min(map(len, pair)) + half > length:
                continue  # both are of the longer kind, and meet in another part
            start = next(iter(counts))[:half]
            a, b = start + pair[0], start + pair[1]
            if backwards and a[::-1][:half] == b[::-1][:half]:
                continue  # met by their beginning
            for word, other in ((a, b), (b, a)):
                n, best, other = counts[other], near.get(word), other[::-1] if backwards else other
                total, most, name = best or (0, 0, "")
                near[word] = (total + 1, n, other) if n > most or n == most and other < name else (total + 1, most, name)
        for word, (total, most, name) in near.items():
            yield word[::-1] if backwards else word, total, most, name

    def parts() -> Iterator[tuple[int, bool, dict[str, int]]]:
        key, counts = None, {}
        for batch in batches:
            for length, backwards, letters, n in zip(*(column.to_pylist() for column in batch.columns)):
                if key != (new := (length, backwards, letters[: length // 2])):
                    if len(counts) > 1:
                        yield *key[:2], counts
                    key, counts = new, {}
                counts[letters] = n
        if len(counts) > 1:
            yield *key[:2], counts

    rows = []
    for part in parts():
        rows.extend(found(*part))
        if len(rows) > 10_000:
            yield pa.RecordBatch.from_pylist([dict(zip(("word", "n_near", "near_n", "near"), row)) for row in rows])
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist([dict(zip(("word", "n_near", "near_n", "near"), row)) for row in rows])


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the steps from word to form end.  Each round doubles the steps taken."""
    spark, path = forms.sparkSession, work_dir(forms.sparkSession, "spelling_roots")
    forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{path}/0")
    step, now = 0, spark.read.parquet(f"{path}/0")
    while not now.where("moved").isEmpty():
        further = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step += 1
        now.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).write.parquet(f"{path}/{step}")
        now = spark.read.parquet(f"{path}/{step}")
    return now.select("word", "root")


def spelling_variants(documents: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts with enough letters and occurrences.

    A word is a whole run of letters, with A-Z as a-z, and n says how often it
    occurs.  Near words differ by one letter that is added, left out or
    replaced; n_near says how many there are.  The form is the most common of
    them, of equals the first in code-point order, if it occurs at least
    ``times`` as often as the word; else it is null.  The root is where the
    steps from form to form end, or the word itself.

    Null texts have no words, texts and words can have any length, and repeated
    documents count each time.  Only the column ``text`` is read.  ``times`` is
    2 or more, so that the steps always end.
    """
    if times < 2 or least_letters < 2:
        raise ValueError("times and least_letters must be 2 or more")
    spark, path = documents.sparkSession, work_dir(documents.sparkSession, "spelling_variants")
    count_words(documents, least_letters, least_count).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")

    # A word meets those of its own length and of the next one, and as the longer one those of the length before.
    size = F.length("word")
    entries = words.withColumn("length", F.explode(F.array(size, size - 1))).where(F.col("length") >= least_letters)
    entries = entries.withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True))))
    entries = entries.select("length", "backwards", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).alias("letters"), "n")
    half = F.expr("substring(letters, 1, length div 2)")
    near = entries.repartition("length", "backwards", half).sortWithinPartitions("length", "backwards", "letters").mapInArrow(near_words, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, -F.col("best.less")).alias("form_n")
    )
    found.write.parquet(f"{path}/near")
    found = spark.read.parquet(f"{path}/near")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
