"""Learning a product's category from its name, to fill missing categories.

Category labels are normalised (trimmed, case-folded), so spelling variants
collapse into one class; a prediction is reported in the class's most common
spelling.  Each word of a name is evidence for the classes it was seen in, as in naive
Bayes, but weighted by how much the word says about the class: brands, colours and adjectives
spread over all classes and count almost nothing, while a word for a kind of product counts fully
even if it was seen once.  So the model also works on short product lists.

Learning is one aggregation of (word, class) counts.  Scoring joins the words of distinct names to
that table, so both scale with the product list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import stored

SMOOTHING = 0.5


def label_key(category: F.Column | str) -> F.Column:
    c = F.col(category) if isinstance(category, str) else category
    return F.lower(F.trim(c))


def labelled(products: DataFrame) -> DataFrame:
    """Products with a name and a category, with their normalised label."""
    return products.where(F.col("product_name").isNotNull() & F.col("category").isNotNull()).withColumn(
        "label_key", label_key("category")
    ).where(F.col("label_key") != "")


def class_spellings(products: DataFrame) -> DataFrame:
    """Each normalised class with its most common spelling (ties: smallest text)."""
    counts = labelled(products).groupBy("label_key", "category").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("label_key").agg(
        F.max_by("category", F.struct(F.col("n"), F.lit(0) - F.length("category"), F.col("category"))).alias(
            "spelling"
        )
    )


def name_words(name: str) -> F.Column:
    """The distinct lower-case words of a name that have two letters or more."""
    return F.array_distinct(F.filter(F.split(F.lower(name), r"[^\p{L}]+"), lambda w: F.length(w) > 1))


def fit(products: DataFrame) -> DataFrame:
    """Evidence of each known word for each class: ``word``, ``label_key`` and ``score``.

    The empty word stands in every name and carries the classes' own frequencies, which decide
    only where no word does.  Classes are a short list, collected with their sizes.
    """
    data = stored(products.sparkSession, labelled(products).select("label_key", name_words("product_name").alias("words")), "labelled")
    sizes = {r["label_key"]: r["count"] for r in data.groupBy("label_key").count().collect()}
    seen = data.select("label_key", F.explode("words").alias("word")).groupBy("word", "label_key").count()
    words = seen.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("label_key", "count"))).alias("by_class"))

    counts = F.map_values("by_class")
    total = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n)
    entropy = F.aggregate(counts, F.lit(0.0), lambda a, n: a - n / total * F.log(n / total))
    says = F.pow(1 - entropy / F.log(F.lit(max(len(sizes), 2))), F.lit(2))
    of_class = lambda label: F.coalesce(F.try_element_at("by_class", F.lit(label)), F.lit(0))
    scores = [
        F.struct(F.lit(label).alias("label_key"), (says * F.log((of_class(label) + SMOOTHING) / (size + 2 * SMOOTHING))).alias("score"))
        for label, size in sizes.items()
    ]
    evidence = words.select("word", F.explode(F.array(*scores)).alias("e")).select("word", "e.*") if scores else None
    prior = [("", label, 1e-6 * size / sum(sizes.values())) for label, size in sizes.items()]
    prior = products.sparkSession.createDataFrame(prior, "word string, label_key string, score double")
    return stored(products.sparkSession, prior.unionByName(evidence) if evidence is not None else prior, "evidence")


def predict(model: DataFrame, products: DataFrame) -> DataFrame:
    """``products`` that have a name, with their predicted normalised class as ``predicted_key``."""
    named = products.where(F.col("product_name").isNotNull())
    names = named.select("product_name").distinct()
    words = names.select("product_name", F.explode(F.array_append(name_words("product_name"), F.lit(""))).alias("word"))
    scores = words.join(model, "word").groupBy("product_name", "label_key").agg(F.sum("score").alias("score"))
    best = scores.groupBy("product_name").agg(F.max_by("label_key", F.struct("score", "label_key")).alias("predicted_key"))
    return named.join(best, "product_name", "left")


def backfill_categories(products: DataFrame) -> DataFrame:
    """product_id and PredictedCategory for every product whose category is null and name is not."""
    predicted = predict(fit(products), products.where(F.col("category").isNull()))
    spellings = class_spellings(products)
    return predicted.join(spellings, predicted["predicted_key"] == spellings["label_key"], "left").select(
        "product_id", F.col("spelling").alias("PredictedCategory")
    )


def holdout_accuracy(products: DataFrame, fraction: float = 0.2, seed: int = 7) -> float:
    """Share of randomly withheld labelled products whose class is predicted correctly."""
    held, train = stored(products.sparkSession, labelled(products), "labelled").randomSplit([fraction, 1 - fraction], seed)
    right = F.avg((F.col("predicted_key") == F.col("label_key")).cast("int"))
    return predict(fit(train), held).agg(right).first()[0]
