"""Scoring documents by quality with two classifiers that teach each other."""

from __future__ import annotations

import math

from pyspark.ml import Model, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.ranking import rank_in_groups
from demandcast.llm.storage import stored

#: Labelled documents to fit on, and those that a view labels for the other in a round, at most (on average).
LABELLED, TAUGHT = 20_000, 20_000
#: Rounds of exchange, and how sure a view must be of a label that it hands on.
ROUNDS, SURE = 2, 0.95
#: Steps of each fit, and the tasks that share it: the sample is small, so more would only wait for each other.
STEPS, FIT_TASKS = 12, 4
TEXT_FEATURES, PLACE_FEATURES = 1 << 14, 1 << 8


def add_views(docs: DataFrame, text: str, place: list[str]) -> DataFrame:
    """Add ``content``, the words of the text, and ``page``, what is known of the page without reading it.

    ``page`` has the columns ``place``, the length, and the shares of lines,
    capitals, digits and signs.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    size = F.greatest(F.length(body), F.lit(1))

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace(body, pattern, "")) / size

    shapes = {"_long": F.log1p(F.length(body)), "_lines": share(r"[^\n]+"), "_capitals": share("[^A-Z]+"),
              "_digits": share("[^0-9]+"), "_signs": share(r"[\p{L}\s0-9]+")}
    named = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("?"))) for c in place]
    docs = docs.withColumns(shapes | {"_words": F.split(body, r"\s+"), "_place": F.array(*named).cast("array<string>")})
    stages = [HashingTF(inputCol="_words", outputCol="_counts", numFeatures=TEXT_FEATURES),
              Normalizer(inputCol="_counts", outputCol="content"),
              HashingTF(inputCol="_place", outputCol="_where", numFeatures=PLACE_FEATURES),
              VectorAssembler(inputCols=[*shapes, "_where"], outputCol="page")]
    made = Pipeline(stages=stages).fit(docs).transform(docs)
    return made.drop(*shapes, "_words", "_place", "_counts", "_where")


def _fit(rows: DataFrame, view: str) -> Model:
    return LogisticRegression(featuresCol=view, labelCol="good", weightCol="weight", regParam=1e-3, maxIter=STEPS,
                              rawPredictionCol="_raw", probabilityCol="_sure", predictionCol="_guess").fit(rows.coalesce(FIT_TASKS))


def _odds(rows: DataFrame, model: Model, name: str) -> DataFrame:
    """Add the log-odds that a view gives for a good document."""
    return model.transform(rows).withColumn(name, vector_to_array("_raw")[1]).drop("_raw", "_sure", "_guess")


def _sampling(classes: dict[float, int], limit: int) -> tuple[Column, Column]:
    """The share of each class of ``good`` to take, and the weight that restores the classes' sizes.

    At most ``limit`` rows are taken, and a rare class is taken whole.
    """
    taken: dict[float, float] = {}
    for good, count in sorted(classes.items(), key=lambda c: c[1]):
        taken[good] = min(count, (limit - sum(taken.values())) / (len(classes) - len(taken)))
    share, weight, mean = F.lit(0.0), F.lit(0.0), sum(taken.values()) / max(sum(classes.values()), 1)
    for good, count in classes.items():
        share = F.when(F.col("good") == good, taken[good] / count).otherwise(share)
        weight = F.when(F.col("good") == good, count / taken[good] * mean).otherwise(weight)
    return share, weight


def _class_sizes(rows: DataFrame) -> dict[float, int]:
    return {row["good"]: row["count"] for row in rows.groupBy("good").count().collect()}


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  place: tuple[str, ...] = ("source", "lang"), label_col: str = "quality", seed: int = 0) -> DataFrame:
    """Score every document, from 0 to 1, by how likely it is a good one.

    One classifier reads the words, the other knows only the page: where it is
    from and how it is laid out.  Both start from the labelled documents.  In each round
    either judges all unlabelled documents, and of those it is sure of, up to ``TAUGHT`` join
    the other's next training set.  A fifth of the labelled documents is kept out of that
    to calibrate the two, whose calibrated log-odds are then averaged.

    ``labels`` has the id and ``label_col`` (1 good, 0 bad).  The models are fitted
    on a sample of at most about ``LABELLED`` labelled documents, picked by hash; all
    documents are scored.  A rare class is sampled whole, and weights restore the
    classes' shares; each class has its part in the calibration.  Returns the id, ``score``, ``content_score``,
    ``page_score`` and ``good`` (score at least a half).  Null texts count as
    empty and null places as places of their own; null labels are ignored.
    Where the documents' labels don't hold both classes, all scores are null.  Rows that repeat an id
    each have their own score; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *place)
    marks = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("good"))
    marks = stored(marks.join(docs.select("id"), "id", "left_semi"), "quality-labels")
    classes = _class_sizes(marks)
    if len(classes) < 2:
        empty = F.lit(None).cast("double")
        return docs.select(F.col("id").alias(id_col), empty.alias("score"), empty.alias("content_score"),
                           empty.alias("page_score"), F.lit(None).cast("boolean").alias("good"))

    def draw(turn: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed + turn), "id"), F.lit(1 << 30)) / (1 << 30)

    def with_views(chosen: DataFrame, name: str) -> DataFrame:
        # The chosen are few at any size of the corpus, so the texts stay where they are.
        return stored(add_views(docs.join(F.broadcast(chosen), "id"), "text", list(place)).select(*chosen.columns, *views), name)

    views, sure = ("content", "page"), math.log(SURE / (1 - SURE))
    share, weight = _sampling(classes, LABELLED)
    chosen = (rank_in_groups(marks.where(draw(0) < share), ["good"], ["id"], seed)
              .select("id", "good", weight.alias("weight"), (F.col("rank") % 5).cast("int").alias("fold")))
    sample = with_views(chosen, "quality-sample")
    # The only document of a class serves both to learn from and to calibrate.
    alone = F.col("good").isin([good for good, count in classes.items() if count == 1])
    train, check = sample.where((F.col("fold") > 0) | alone).drop("fold"), sample.where("fold = 0")
    models = {v: _fit(train, v) for v in views}
    viewed = add_views(docs, "text", list(place))
    for turn in range(1, ROUNDS + 1):
        judged = viewed
        for v in views:
            judged = _odds(judged, models[v], f"{v}_odds")
        judged = stored(judged.select("id", *(f"{v}_odds" for v in views)).join(marks, "id", "left_anti"), "quality-odds")
        taught = {}
        for v, other in zip(views, reversed(views)):
            odds = F.col(f"{other}_odds")
            told = judged.where(F.abs(odds) > sure).groupBy("id").agg((F.max(odds) > 0).cast("double").alias("good"))
            share, weight = _sampling(_class_sizes(told), TAUGHT)
            taught[v] = with_views(told.where(draw(turn) < share).withColumn("weight", weight), f"taught-{v}")
        models = {v: _fit(train.unionByName(taught[v]), v) for v in views}
    scored, odds = viewed, {}
    for view in views:
        # One factor and one shift turn a view's log-odds into those seen in the documents kept out.
        seen = VectorAssembler(inputCols=["odds"], outputCol="only").transform(_odds(check, models[view], "odds"))
        scale = _fit(seen, "only")
        scored = _odds(scored, models[view], f"{view}_odds")
        odds[view] = F.col(f"{view}_odds") * float(scale.coefficients[0]) + float(scale.intercept)

    def chance(x: Column) -> Column:
        return 1 / (1 + F.exp(-x))

    score = chance((odds["content"] + odds["page"]) / 2)
    return scored.select(F.col("id").alias(id_col), score.alias("score"), chance(odds["content"]).alias("content_score"),
                         chance(odds["page"]).alias("page_score"), (score >= 0.5).alias("good"))
