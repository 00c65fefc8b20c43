"""Grouping spelling variants of words under their usual form.

Words that differ by one inserted, deleted or replaced letter are found with an index of grams of variable
length. A gram is made longer as long as it is frequent, so few words share one. An edit can only change the
grams that cover it. Each word has its own bound on how many those are, and shares all others with its
neighbours. It is therefore enough to merge the lists of a word's rarest grams, one more than the bound. What
the lists have in common is then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.components import checkpointed

#: A run of Latin letters, accented ones included.
WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST, LONGEST = 2, 7
#: A gram is frequent if it makes up more than one in so many of all grams of its length.
FREQUENT = 5_000
#: Grams above one in so many are ranked by their count; all others count as equally rare.
RANKED = 50_000
_END = "\x00"


def word_counts(documents: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): the words of all texts, with A-Z in lower case, of at least that length and count."""
    words = documents.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    spelled = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counts = spelled.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def gram_dictionary(words: DataFrame) -> dict[str, float]:
    """Counts of the grams that are not rare, and under "" the count above which a gram is frequent.

    At most ``RANKED`` grams of each length can be among them.
    """
    marked = F.concat("word", F.lit(_END))
    every = F.transform(F.sequence(F.lit(SHORTEST), F.lit(LONGEST - 1)), lambda size: F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(marked) - size + 1)), lambda at: marked.substr(at, size)))
    grams = words.select(F.explode(F.flatten(every)).alias("gram")).groupBy("gram").agg(F.count("*").alias("count"))
    total = words.agg(F.sum(F.length("word"))).first()[0] or 0
    return {row.gram: row["count"] for row in grams.where(F.col("count") > total / RANKED).toLocalIterator()} | {"": total / FREQUENT}


def rare_grams(word: str, longest: int, counts: dict[str, float]) -> list[tuple[str, int]]:
    """(gram, place) of the grams of which an edited word keeps at least one.

    The word is decomposed into one gram from each place on: the shortest that isn't frequent, or one of
    ``longest`` letters.
    """
    frequent = counts[""]
    marked = word + _END
    size, covering, grams = len(marked), [0] * (len(marked) + 1), []
    for start in range(size - 1):
        end = start + SHORTEST
        while end < size and end - start < longest and counts.get(marked[start:end], 0) > frequent:
            end += 1
        grams.append((marked[start:end], start))
        covering[start] += 1
        covering[end] -= 1
    most = covered = 0
    for change in covering[: size - 1]:
        covered += change
        most = max(most, covered)
    distinct = sorted({gram for gram, _ in grams}, key=lambda gram: (counts.get(gram, 0), gram))
    chosen = set(distinct[: most + 1])
    return [found for found in grams if found[0] in chosen]


def _listed(words: DataFrame, counts: dict[str, float], longer: bool) -> DataFrame:
    """The words under the keys of their grams, as the longer or the shorter word of a pair.

    An edit leaves a gram at its place from the start or, behind a letter too many, from the end. Both
    words of a pair are decomposed alike, by the length of the longer one.
    """
    shared = words.sparkSession.sparkContext.broadcast(counts)

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                rows, grams, places, kinds = [], [], [], []
                part = batch.slice(at, 2000)
                for row, word in enumerate(part.column(0).to_pylist()):
                    size = len(word)
                    own = rare_grams(word, min(LONGEST, size - 2), counts)
                    for gram, place in own:
                        rows.append(row)
                        grams.append(gram)
                        places.append(place)
                        kinds.append(3 * size)
                    above = size if longer else size + 1
                    for gram, place in own if longer else rare_grams(word, min(LONGEST, above - 2), counts):
                        rows += [row, row]
                        grams += [gram, gram]
                        places += [place, place - 1 if longer else place]
                        kinds += [3 * above + 1, 3 * above + 2]
                taken = part.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(grams, pa.string()), pa.array(places, pa.int32()), pa.array(kinds, pa.int32())],
                    [*part.schema.names, "gram", "place", "kind"])

    found = words.mapInArrow(listed, "word string, n long, letters long, gram string, place int, kind int")
    return found.select(F.xxhash64("gram", "place", "kind").alias("key"), "word", "n", "letters")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every pair of ``words`` (word, n) that one edit parts, in both directions.

    Words must have at least five letters; then some gram always survives an edit.
    """
    counts = gram_dictionary(words)
    letters = F.aggregate(F.split("word", ""), F.lit(0).cast("long"), lambda bits, letter: bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.ascii(letter), F.lit(64)))))
    words = words.select("word", "n", letters.alias("letters"))
    a, b = _listed(words, counts, True).alias("a"), _listed(words, counts, False).alias("b")
    longer = F.length("a.word") > F.length("b.word")
    # An edit adds and removes one letter at most, which is quick to test.
    close = F.when(F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2, F.levenshtein("a.word", "b.word", 1)).otherwise(-1)
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & (longer | (F.col("a.word") < F.col("b.word"))) & (close == 1))
    pairs = met.select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the end of each chain of forms. Every pass doubles the steps taken."""
    steps = checkpointed(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")))
    while steps.where("open").limit(1).count():
        ahead = steps.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        steps = checkpointed(steps.join(ahead, F.col("root") == F.col("_at"), "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("open")))
    return steps.select("word", "root")


def group_spellings(documents: DataFrame, ratio: int = 5, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """One row per word of the corpus (see :func:`word_counts`) with its usual form.

    ``form`` is the most frequent of the words one edit away (of equal ones the first in code-point order) if
    it occurs at least ``ratio`` times as often as the word, else null; ``form_n`` is its count. ``root``
    follows the forms to the last; it is the word itself if that has no form. ``n_near`` counts the words
    one edit away. Null texts have no words.
    """
    if min_length < 5 or ratio < 2:
        raise ValueError("words need at least five letters, and forms at least twice the count")
    words = checkpointed(word_counts(documents, min_length, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("least"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    usual = -F.col("best.least") >= ratio * F.col("n")
    found = checkpointed(found.select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.least")).alias("form_n")))
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
