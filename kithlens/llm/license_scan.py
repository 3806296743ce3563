"""Paragraph-level license detection using only DataFrame functions.

A logistic regression over binary unigram and bigram features predicts each paragraph's license family,
or unknown. Probabilities are calibrated on held-out examples. A prediction is confirmed if the
paragraph also contains most of the bigrams of a template in that family.

The model tables scale with the templates rather than the corpus, so they are safe to broadcast.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.llm import license_texts
from kithlens.storage.scratch import materialize

UNKNOWN = "unknown"
MAX_GRAMS = 100_000

# Oversample by this many paragraphs so that even a very small sample does not fall short by chance.
SAMPLE_MARGIN = 100

# A paragraph ends at a blank line or at a line that ends a sentence, so that wrapped lines stay together.
PARAGRAPH_END = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|[ \t\r]*\n)"
WORD_PATTERN = r"[a-z0-9ß-῿]+"
SIMILARITY_EXPR = "array_max(transform(templates, pairs -> size(array_intersect(pairs, grams)) / size(pairs)))"

# English stop words. N-grams made up only of these carry no signal and would pull every paragraph into the shuffle.
STOP_WORDS = (
    "a an and any are as at be by can for from has have he if in is it its may no not now of on one or she "
    "that the their this to was with you"
).split()

# Number of examples generated per template. Every fourth one is held out for calibration.
NUM_VARIANTS = 24
TEMPERATURES = (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0)
UNKNOWN_BIASES = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0, 3.0)


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated classifier. ``weights`` has ``gram, weights`` and ``templates`` has ``family, templates``."""

    classes: list[str]
    intercepts: list[float]
    weights: DataFrame
    templates: DataFrame


def train_license_model(
    background: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    background_paragraphs: int = 2000,
) -> LicenseModel:
    """Train a license classifier on ``family, text`` templates, defaulting to the built-in ones.

    Templates are augmented with word dropout and background text, taken from a deterministic sample of
    at most ``background_paragraphs`` paragraphs of ``background``. Sampled paragraphs that resemble no
    template also serve as examples of the unknown class, along with the built-in hard negatives.
    """
    spark = background.sparkSession
    labeled_texts = [
        *(templates or license_texts.templates()),
        *((UNKNOWN, text) for text in license_texts.HARD_NEGATIVES),
    ]
    classes = [UNKNOWN, *sorted({family for family, _ in labeled_texts} - {UNKNOWN})]
    seeds = [
        {"key": key, "family": family, "paragraph": text}
        for key, (family, text) in enumerate(labeled_texts)
    ]
    seeds = _create_literal_df(
        spark, seeds, "key: bigint, family: string, paragraph: string"
    )
    informative_grams = materialize(_select_informative_grams(seeds))
    vocabulary = informative_grams.select("gram").distinct()
    grams = [
        row.gram for row in vocabulary.orderBy("gram").limit(MAX_GRAMS + 1).collect()
    ]
    if len(grams) > MAX_GRAMS:
        raise ValueError(
            f"the templates have more than {MAX_GRAMS} different words and word pairs"
        )
    bigrams = informative_grams.filter(f"is_pair AND family != '{UNKNOWN}'").groupBy(
        "family", "key"
    )
    family_templates = bigrams.agg(F.collect_set("gram").alias("pairs")).groupBy(
        "family"
    )
    family_templates = materialize(
        family_templates.agg(F.collect_list("pairs").alias("templates"))
    )

    negatives = _sample_negative_paragraphs(
        background, background_paragraphs, vocabulary, family_templates
    )
    examples = _generate_training_examples(seeds, negatives).withColumn(
        "label", F.array_position(F.lit(classes), F.col("family")) - 1
    )
    examples = examples.select(
        F.struct("key", "variant", "label").alias("key"), "paragraph"
    )
    examples = _extract_vocabulary_grams(examples, vocabulary).selectExpr(
        "key.*", "cast(grams AS array<string>) AS grams"
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, grams)), "grams", "features", binary=True
    )
    # The training set is small, and a single sorted partition makes the fit reproducible on any cluster.
    examples = vectorizer.transform(
        materialize(examples.repartition(1).sortWithinPartitions("key", "variant"))
    )
    lr = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40, tol=1e-4
    )
    lr_model = lr.fit(examples.filter("variant % 4 != 3"))

    temperature, unknown_bias = _fit_calibration(
        lr_model.transform(examples.filter("variant % 4 = 3"))
    )
    intercepts = (lr_model.interceptVector.toArray() / temperature).tolist()
    intercepts[0] += unknown_bias
    coefficients = (
        (lr_model.coefficientMatrix.toArray().T / temperature).round(5).tolist()
    )
    weights = [
        {"gram": gram, "weights": gram_weights}
        for gram, gram_weights in zip(grams, coefficients, strict=True)
    ]
    return LicenseModel(
        classes,
        intercepts,
        _create_literal_df(spark, weights, "gram: bigint, weights: array<double>"),
        family_templates,
    )


def classify_paragraphs(
    documents: DataFrame, model: LicenseModel, min_similarity: float = 0.75
) -> DataFrame:
    """Return ``doc_id, paragraph, family, probability, similarity, confirmed`` for paragraphs not classified as unknown.

    ``paragraph`` is a zero-based index. ``similarity`` is the largest fraction of a template's bigrams
    found in the paragraph. Ties between classes resolve to unknown first, then by name. Null and empty
    texts produce no rows, and duplicate input rows are reported once.
    """
    paragraph_grams = _extract_vocabulary_grams(
        _split_paragraphs(documents), model.weights
    )
    weighted_grams = paragraph_grams.select(
        "key", F.explode("grams").alias("gram")
    ).join(F.broadcast(model.weights), "gram")
    logits = F.array(
        *(
            F.sum(F.col("weights")[class_index]) + bias
            for class_index, bias in enumerate(model.intercepts)
        )
    )
    scored = weighted_grams.groupBy("key").agg(
        logits.alias("logits"), F.collect_list("gram").alias("grams")
    )
    scored = scored.withColumn("best", F.array_max("logits"))
    family = F.element_at(
        F.lit(model.classes), F.expr("int(array_position(logits, best))")
    )
    with_templates = scored.withColumn("family", family).join(
        F.broadcast(model.templates), "family"
    )
    return with_templates.selectExpr(
        "key.doc_id",
        "key.place AS paragraph",
        "family",
        "1 / aggregate(logits, 0D, (total, logit) -> total + exp(logit - best)) AS probability",
        f"{SIMILARITY_EXPR} AS similarity",
    ).withColumn("confirmed", F.col("similarity") >= min_similarity)


def scan_licenses(
    documents: DataFrame, model: LicenseModel, min_similarity: float = 0.75
) -> DataFrame:
    """Return ``doc_id, license, probability, families, n_confirmed, n_unconfirmed`` for every row.

    ``license`` is the most probable of the confirmed ``families``. If none is confirmed, as with a null
    or empty text, it is ``unknown`` with a null probability. Rows that share an id, including null, are
    treated as parts of one document and get the same result.
    """
    predictions_by_doc = classify_paragraphs(documents, model, min_similarity).groupBy(
        F.struct("doc_id").alias("document")
    )
    summary = predictions_by_doc.agg(
        F.expr(
            "max(if(confirmed, struct(round(probability, 9) AS probability, family), null)) AS best"
        ),
        F.expr("sort_array(collect_set(if(confirmed, family, null))) AS families"),
        F.expr("count_if(confirmed) AS n_confirmed"),
        F.expr("count_if(NOT confirmed) AS n_unconfirmed"),
    )
    doc_keys = documents.select(F.struct("doc_id").alias("document"))
    return doc_keys.join(materialize(summary), "document", "left").selectExpr(
        "document.doc_id",
        f"coalesce(best.family, '{UNKNOWN}') AS license",
        "best.probability",
        "coalesce(families, array()) AS families",
        "coalesce(n_confirmed, 0) AS n_confirmed",
        "coalesce(n_unconfirmed, 0) AS n_unconfirmed",
    )


def sample_paragraphs(documents: DataFrame, sample_size: int) -> DataFrame:
    """Return ``key, paragraph`` for the ``sample_size`` distinct paragraphs of 20 to 1,000 bytes with the lowest hashes.

    An approximate distinct count sets the hash threshold, so only about twice the sample size passes
    the filter across all tasks. Duplicate paragraphs count once.
    """
    paragraphs = documents.select(
        F.explode(F.split("text", PARAGRAPH_END)).alias("paragraph")
    )
    candidates = paragraphs.filter(
        "octet_length(paragraph) BETWEEN 20 AND 1000"
    ).withColumn("key", F.xxhash64("paragraph"))
    distinct_count = candidates.agg(F.approx_count_distinct("key")).first()[0]
    target_count = 2 * sample_size + SAMPLE_MARGIN
    max_key = (2**64 - 1) * target_count // max(distinct_count, target_count) - 2**63
    return (
        candidates.filter(F.col("key") <= max_key)
        .select("key", "paragraph")
        .distinct()
        .orderBy("key")
        .limit(sample_size)
    )


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a JSON literal, which avoids starting a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return materialize(spark.range(1, numPartitions=1).select(F.inline(parsed)))


def _split_paragraphs(documents: DataFrame) -> DataFrame:
    paragraphs = documents.select(
        "doc_id",
        F.posexplode(F.split("text", PARAGRAPH_END)).alias("place", "paragraph"),
    )
    return paragraphs.selectExpr(
        "struct(doc_id, place, xxhash64(paragraph) AS content) AS key", "paragraph"
    )


def _explode_words(paragraphs: DataFrame) -> DataFrame:
    """Explode paragraphs into one row per ``word`` with its ``following`` word, normalizing articles to "the"."""
    tokenized = paragraphs.withColumn(
        "words", F.regexp_extract_all(F.lower("paragraph"), F.lit(WORD_PATTERN), 0)
    )
    words = tokenized.selectExpr("*", "posexplode_outer(words) AS (position, word)")
    words = words.withColumn(
        "following", F.expr("coalesce(get(words, position + 1), '')")
    )
    return words.replace(["a", "an"], "the", ["word", "following"])


def _select_informative_grams(seeds: DataFrame) -> DataFrame:
    grams_expr = "stack(2, false, xxhash64(word), word, true, xxhash64(word, following), following) AS (is_pair, gram, last)"
    candidates = (
        _explode_words(seeds)
        .selectExpr("key", "family", "word", grams_expr)
        .filter("last != ''")
    )
    is_uninformative = [
        F.col(name).isin(STOP_WORDS) | F.col(name).rlike("^[0-9]+$")
        for name in ("word", "last")
    ]
    return candidates.filter(~(is_uninformative[0] & is_uninformative[1])).select(
        "key", "family", "is_pair", "gram"
    )


def _extract_vocabulary_grams(
    paragraphs: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return ``key, grams`` for paragraphs with in-vocabulary n-grams. Other n-grams are dropped before the shuffle."""
    gram = F.explode(F.array(F.xxhash64("word"), F.xxhash64("word", "following")))
    grams = _explode_words(paragraphs).select("key", gram.alias("gram"))
    known_grams = grams.join(
        F.broadcast(vocabulary.select("gram")), "gram", "left_semi"
    )
    return known_grams.groupBy("key").agg(F.collect_set("gram").alias("grams"))


def _sample_negative_paragraphs(
    background: DataFrame,
    sample_size: int,
    vocabulary: DataFrame,
    family_templates: DataFrame,
) -> DataFrame:
    """Return ``key, paragraph`` for the sampled paragraphs whose similarity to every template is below 0.5."""
    sample = materialize(sample_paragraphs(background, sample_size))
    all_templates = family_templates.agg(
        F.flatten(F.collect_list("templates"))
    ).scalar()
    with_templates = _extract_vocabulary_grams(sample, vocabulary).withColumn(
        "templates", all_templates
    )
    return materialize(
        sample.join(
            with_templates.filter(f"{SIMILARITY_EXPR} >= 0.5"), "key", "left_anti"
        )
    )


def _generate_training_examples(seeds: DataFrame, negatives: DataFrame) -> DataFrame:
    """Return ``key, variant, family, paragraph`` for the augmented seeds and the negative examples.

    Later variants drop about one word in twelve, and every third variant is prefixed with background text.
    """
    variants = seeds.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(NUM_VARIANTS - 1)))
    )
    variants = variants.withColumn(
        "prose", negatives.agg(F.sort_array(F.collect_list("paragraph"))).scalar()
    )
    dropout_expr = "filter(split(paragraph, ' '), (word, place) -> variant < 12 OR pmod(hash(key, variant, place), 12) > 0)"
    prefix_expr = "if(variant % 3 = 2, get(prose, pmod(hash(key, variant), greatest(size(prose), 1))), null)"
    augmented = variants.selectExpr(
        "key",
        "variant",
        "family",
        f"concat_ws(' ', {prefix_expr}, {dropout_expr}) AS paragraph",
    )
    return augmented.union(
        negatives.selectExpr(
            "key", f"int({NUM_VARIANTS} + pmod(key, 4))", f"'{UNKNOWN}'", "paragraph"
        )
    )


def _fit_calibration(held_out: DataFrame) -> tuple[float, float]:
    """Grid search for the temperature and unknown-class bias that minimize log loss on the held-out examples."""
    trials = held_out.select("label", vector_to_array("rawPrediction").alias("raw"))
    trials = trials.withColumn("temperature", F.explode(F.lit(list(TEMPERATURES))))
    trials = trials.withColumn("bias", F.explode(F.lit(list(UNKNOWN_BIASES))))
    odds_expr = "transform(raw, (logit, class) -> exp((logit - array_max(raw)) / temperature + if(class = 0, bias, 0)))"
    log_loss = F.expr(
        "avg(-ln(1e-12 + odds[int(label)] / aggregate(odds, 0D, (total, odd) -> total + odd))) AS loss"
    )
    losses = (
        trials.withColumn("odds", F.expr(odds_expr))
        .groupBy("temperature", "bias")
        .agg(log_loss)
    )
    return tuple(
        losses.orderBy("loss", "temperature", "bias")
        .select("temperature", "bias")
        .first()
    )
