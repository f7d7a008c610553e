"""Score how likely a text is toxic, by boosted trees over dense measures.

The measures are rates per word: insults from a word list, insults in disguised
spelling, insults near a second-person pronoun, capitals, and punctuation.  A
second word list is learned from half of the labelled texts, so that insults of
any language count; the trees are fitted on the other half, where those words are
as telling as in any new text.  The trees' output is calibrated by isotonic
regression on labelled texts that the trees have not seen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scores from here on count as toxic.
THRESHOLD = 0.3
#: The trees are fitted on at most about so many labelled texts.
TRAINING_ROWS = 50_000
#: A learned word stands in at least so many toxic texts, and in so few others that this share of its texts is toxic.
LEARNED_TEXTS, LEARNED_SHARE = 3, 0.8
#: Of the learned words, those in most toxic texts are used.
LEARNED_WORDS = 2_000

INSULTS = """
abschaum basura clown cretin crétin dirtbag disgusting dummkopf dumb estúpido fool freak garbage idiot idiota
imbecile imbécile jerk loser lowlife miserable missgeburt moron pathetic scum scumbag stupid trash vermin worthless
""".split()
YOU = "you your yours yourself u ur du dich dein ihr tu te toi vous votre usted ustedes".split()
#: Characters that stand for a letter in disguised spellings.
DISGUISES = {"a": "a@4", "e": "e3", "i": "i1!|", "o": "o0", "s": "s$5", "t": "t7+", "l": "l1"}


def one_of(words: list[str]) -> str:
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(words)})s?(?![\p{{L}}\p{{N}}])"


def disguised(word: str) -> str:
    """A pattern for a word whose letters may be replaced, or spaced by a dot, dash or star."""
    return "[-.*_]?".join(f"[{DISGUISES[c]}]" if c in DISGUISES else c for c in word)


def measures(text: Column) -> dict[str, Column]:
    """The counts that, divided by the number of words, feed the trees."""
    low = F.lower(text)
    count = lambda of, pattern: F.regexp_count(of, F.lit(pattern))
    near = rf"{one_of(YOU)}(?=(?:[^\p{{L}}]+\p{{L}}+){{0,3}}[^\p{{L}}]+(?:{'|'.join(INSULTS)}))"
    return {
        "insults": count(low, one_of(INSULTS)),
        "written_insults": count(low, one_of([disguised(w) for w in INSULTS])),
        "insults_near_you": count(low, near),
        "capitals": count(text, r"\p{Lu}"),
        "loud_marks": count(text, r"[!?]{2,}"),
        "marks": count(text, r"[!?*#@$%&]+"),
    }


def letters(text: Column) -> Column:
    """All words of a text in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))


def chosen(labels: DataFrame, rows: int) -> DataFrame:
    """doc_id and label of about ``rows`` labelled documents at most, and whether words are learned from them.

    Null labels are skipped, and of several for one document the highest counts.
    """
    known = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.max("toxic").cast("double").alias("label")))
    share = rows / max(known.count(), 1)
    return (known.where(place(1, 1_000_000) < share * 1_000_000)
            .withColumn("for_words", place(3, 2) == 0))


def place(seed: int, parts: int) -> Column:
    """One of ``parts`` numbers for each document, the same in every run."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(parts))


def learn_words(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[str]:
    """Words that stand almost only in toxic texts, whatever the language; none if few texts are toxic."""
    known = chosen(labels, rows).where("for_words")
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # at most about ``rows`` of them
    words = texts.select("label", F.explode(F.array_distinct(letters(F.col("text")))).alias("word"))
    found = (words.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
             .where((F.col("toxic") >= LEARNED_TEXTS) & (F.col("toxic") >= LEARNED_SHARE * F.col("texts"))))
    return [r.word for r in found.orderBy(F.desc("toxic"), "word").limit(LEARNED_WORDS).collect()]


def measure(docs: DataFrame, keep: Sequence[str] = (), words: Sequence[str] = ()) -> DataFrame:
    """doc_id, the columns to keep and the array ``features``; a null or empty text has zeros.

    ``words`` is the learned word list.
    """
    learned = F.size(F.filter(letters(F.col("text")), lambda w: w.isin(list(words)))) if words else F.lit(0)
    text = docs.select("doc_id", *keep, F.coalesce("text", F.lit("")).alias("text"))
    length = F.regexp_count("text", F.lit(r"\S+"))
    counts = text.select("doc_id", *keep, length.alias("words"), learned.alias("learned"), *[c.alias(n) for n, c in measures(F.col("text")).items()])
    names = ["learned", *measures(F.col("text"))]
    rates = [F.coalesce(F.try_divide(n, "words"), F.lit(0.0)) for n in names]
    hidden = F.col("written_insults") - F.col("insults")
    return counts.select("doc_id", *keep, F.array(*rates, F.col("insults").cast("double"), hidden.cast("double"),
                                                  F.col("learned").cast("double"), F.log1p("words")).alias("features"))


@dataclass
class Scorer:
    """Fitted trees and calibration.

    Without calibration the trees' own score counts; without trees every text gets ``base``.
    """

    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base: float

    def raw(self, measured: DataFrame) -> DataFrame:
        found = self.trees.transform(measured.withColumn("vector", array_to_vector("features")))
        return found.withColumn("raw", vector_to_array("probability")[1])

    def score(self, measured: DataFrame) -> DataFrame:
        """Add ``score`` from 0 to 1.

        Calibration maps ranges of scores to one value; a small share of the
        trees' own score keeps the order inside such a range.
        """
        if self.trees is None:
            return measured.withColumn("score", F.lit(self.base))
        if self.calibration is None:
            return self.raw(measured).select(*measured.columns, F.col("raw").alias("score"))
        found = self.calibration.transform(self.raw(measured))
        return (found.withColumn("score", 0.98 * F.col("calibrated") + 0.02 * F.col("raw"))
                .select(*measured.columns, "score"))


def train(measured: DataFrame, labels: DataFrame, words: Sequence[str] = (), rows: int = TRAINING_ROWS) -> Scorer:
    """Fit trees on three quarters of the labelled texts, the calibration on the rest.

    ``labels`` holds doc_id and toxic (0 or 1); texts that ``words`` were learned
    from are left out.  Where one of the two parts lacks
    a kind of label, the trees are fitted on all and not calibrated.  With no labels,
    or labels of one kind only, the scorer gives their mean (0 without any).
    """
    known = chosen(labels, rows)
    known = known.where("NOT for_words") if words else known
    data = (measured.join(known.select("doc_id", "label"), "doc_id").withColumn("fold", place(2, 4))
            .withColumn("vector", array_to_vector("features")).persist())
    kinds = {(r.held, r.label): r.n for r in
             data.groupBy((F.col("fold") == 0).alias("held"), "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(kinds.values())
    base = sum(n for (_, label), n in kinds.items() if label == 1) / total if total else 0.0
    if len({label for _, label in kinds}) < 2:
        return Scorer(None, None, base)
    calibrated = len(kinds) == 4
    fitted = data.where("fold <> 0") if calibrated else data
    rarer = min(sum(n for (held, of), n in kinds.items() if of == label and not (held and calibrated)) for label in (0, 1))
    # A leaf of ten texts couldn't set apart a kind with fewer.
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxDepth=3, maxIter=15, stepSize=0.2,
                          minInstancesPerNode=max(1, min(10, rarer // 2)), seed=7).fit(fitted)
    if not calibrated:
        data.unpersist()
        return Scorer(trees, None, base)
    scorer = Scorer(trees, None, base)
    held = scorer.raw(data.where("fold = 0").select("features", "label"))
    scorer.calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(held)
    data.unpersist()
    return scorer
