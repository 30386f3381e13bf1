"""Licence detection: a paragraph classifier predicts candidate families, and template matching confirms them.

The classifier is a multinomial logistic regression on the word unigrams and bigrams of known notices. Each family is
scored independently against ``unknown``, so a paragraph may match several. Scoring is a join with the weights followed
by a sum, so the whole scan uses only built-in Spark functions.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_max,
    arrays_zip,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exp,
    explode,
    from_json,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from shelfsift.functions.binding import with_computed_columns
from shelfsift.llm.corpus import select_id_and_text, join_on_doc_id, deduplicate_by_id
from shelfsift.llm.license_citations import (
    NON_WORD_PATTERN,
    extract_citations,
    wording_of,
)
from shelfsift.llm.license_notices import (
    PASSAGES,
    UNKNOWN,
    names,
    build_training_sentences,
)
from shelfsift.workspace import create_file, materialize, read_file, stage

# N-grams made up only of stop words and numbers are uninformative and would match nearly every paragraph.
_STOP_WORDS = "a an and any are as at by can for in into is it may no not of on or s the this to with you".split()

_PARAGRAPH_KEY = ["doc_id", "paragraph"]

# A line feed ends a paragraph unless it falls mid-sentence, where it may just be line wrapping.
_PARAGRAPH_END = r"\n(?<![^\n\r.!?]\r?\n)"

# Fraction of a template's n-grams that a paragraph must contain to count as similar.
_SIMILARITY_THRESHOLD = 0.5

# Weights are stored as fixed-point integers so that their sums do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000
_CALIBRATION_FOLDS = 5
_TEMPERATURES = [0.5, 0.7, 1.0, 1.4, 2.0]
_UNKNOWN_SHIFTS = [-2.0, -1.0, 0.0, 1.0, 2.0]


@dataclass(frozen=True)
class LicenseModel:
    """A trained licence classifier and the templates used to confirm its predictions.

    ``weights`` maps each ``gram`` to one weight per entry in ``families``, the first of which is ``unknown``.
    ``templates`` holds the ``family``, ``license_id`` and ``wording`` of each licence passage. The size of both tables
    depends only on the built-in notices, not on the corpus.
    """

    families: list[str]
    weights: DataFrame
    intercepts: list[float]
    templates: DataFrame
    temperature: float = 1.0
    unknown_shift: float = 0.0

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        metadata = dict(vars(self))
        for name in ("weights", "templates"):
            metadata.pop(name).write.parquet(f"{path}/{name}")
        create_file(
            self.weights.sparkSession, f"{path}/model.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LicenseModel":
        """Load a saved model."""
        tables = {
            name: spark.read.parquet(f"{path}/{name}")
            for name in ("weights", "templates")
        }
        return cls(**json.loads(read_file(spark, f"{path}/model.json")), **tables)


def _create_literal_df(
    spark: SparkSession, schema: str, rows: Sequence[Sequence]
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return materialize(
        spark.range(0, 1, 1, 1).select(
            inline(from_json(lit(rows_json), ArrayType(struct_type)))
        )
    )


def _split_paragraphs(texts: DataFrame) -> DataFrame:
    paragraphs = texts.select(
        "doc_id", posexplode(split("text", _PARAGRAPH_END)).alias("paragraph", "lines")
    )
    normalized = F.replace(lower("lines"), lit("licenc"), lit("licens"))
    return with_computed_columns(paragraphs, spelled=normalized).drop("lines")


def _extract_word_pairs(texts: DataFrame) -> DataFrame:
    """Return one row per ``word`` in each paragraph, paired with the ``following`` word."""
    tokenized = with_computed_columns(
        _split_paragraphs(texts), word=split("spelled", NON_WORD_PATTERN)
    )
    next_words = F.slice("word", 2, size("word")).alias("following")
    return tokenized.select(*_PARAGRAPH_KEY, inline(arrays_zip("word", next_words)))


def _extract_ngrams(texts: DataFrame) -> DataFrame:
    ngram_hashes = array(xxhash64("word"), xxhash64("word", "following"))
    return _extract_word_pairs(texts).select(
        *_PARAGRAPH_KEY, explode(ngram_hashes).alias("gram")
    )


def _extract_informative_ngrams(texts: DataFrame) -> DataFrame:
    is_informative, next_is_informative = (
        ~col(name).isin(_STOP_WORDS) & col(name).rlike("[a-z]")
        for name in ("word", "following")
    )
    keep_bigram = (
        (col("word") != "")
        & (col("following") != "")
        & (is_informative | next_is_informative)
    )
    ngram_hashes = array(
        when(is_informative, xxhash64("word")),
        when(keep_bigram, xxhash64("word", "following")),
    )
    return _extract_word_pairs(texts).select(
        "doc_id", explode(array_compact(ngram_hashes)).alias("gram")
    )


def _template_containment() -> Column:
    """Return the fraction of a template's n-grams that appear in the paragraph."""
    return size(array_intersect("wording", "grams")) / size("wording")


def _with_logits(ngrams: DataFrame, model: LicenseModel) -> DataFrame:
    """Return ``grams`` and ``logits`` for each paragraph with an in-vocabulary n-gram.

    Other paragraphs are omitted; their logits would just be the intercepts.
    """
    weights = broadcast(model.weights)
    weighted_ngrams = (
        ngrams.join(weights, "gram", "left_semi")
        .repartition("doc_id")
        .distinct()
        .join(weights, "gram")
    )
    logits = [
        F.sum(col("weights")[i]) / _FIXED_POINT_SCALE + intercept
        for i, intercept in enumerate(model.intercepts)
    ]
    group_keys = [name for name in ngrams.columns if name != "gram"]
    return weighted_ngrams.groupBy(group_keys).agg(
        collect_list("gram").alias("grams"), array(*logits).alias("logits")
    )


def _probability(
    logit: Column, temperature: Column | float, unknown_shift: Column | float
) -> Column:
    """Convert a family's logit to a calibrated probability in a binary choice against ``unknown``."""
    return 1 / (1 + exp((col("logits")[0] - logit) / temperature + unknown_shift))


def _find_cited_licenses(texts: DataFrame) -> DataFrame:
    """Return ``family``, ``license_id`` and ``is_declared`` for each licence name cited in each paragraph."""
    licenses_by_name = {
        wording_of(name): (family, license_id) for family, license_id, name in names()
    }
    license_info = from_json(
        lit(json.dumps(licenses_by_name)), "map<string, array<string>>"
    )[col("wording")]
    citations = extract_citations(_split_paragraphs(texts), licenses_by_name)
    return citations.select(
        *_PARAGRAPH_KEY,
        license_info[0].alias("family"),
        license_info[1].alias("license_id"),
        "is_declared",
    )


def train_license_model(
    docs: DataFrame, background_paragraphs: int = 2000
) -> LicenseModel:
    """Train the classifier on the built-in notices and up to ``background_paragraphs`` paragraphs from ``docs``.

    The ``unknown`` class consists of sampled paragraphs that neither declare a licence nor resemble a template, plus
    negated declarations, passing mentions and declarations of unlisted licences. One fifth of the background
    paragraphs and sentence frames is held out to tune the temperature and ``unknown`` bias by log loss on unseen text.
    """
    spark = docs.sparkSession
    passages = PASSAGES
    sentences = build_training_sentences()
    families = [UNKNOWN, *sorted({family for family, _, _ in sentences} - {UNKNOWN})]
    passages_df = _create_literal_df(
        spark,
        "doc_id long, family string, license_id string, text string",
        [(i, *row) for i, row in enumerate(passages)],
    )
    templates = (
        _extract_informative_ngrams(passages_df)
        .groupBy("doc_id")
        .agg(collect_set("gram").alias("wording"))
    )
    templates = materialize(
        passages_df.join(templates, "doc_id")
        .select("family", "license_id", "wording")
        .coalesce(1)
    )
    notices = _create_literal_df(
        spark,
        "doc_id long, label int, frame long, text string",
        [
            (i, families.index(family), *rest)
            for i, (family, *rest) in enumerate(sentences)
        ],
    )
    vocabulary = broadcast(
        materialize(
            _extract_informative_ngrams(notices).select("gram").distinct().coalesce(1)
        )
    )

    def extract_features(texts: DataFrame) -> DataFrame:
        ngrams = _extract_ngrams(texts).join(vocabulary, "gram", "left_semi")
        return ngrams.groupBy(_PARAGRAPH_KEY).agg(
            sort_array(collect_set("gram")).alias("grams")
        )

    sampled_docs = materialize(_sample_documents(docs, background_paragraphs))
    background_candidates = extract_features(sampled_docs).join(
        _find_cited_licenses(sampled_docs).filter("is_declared"),
        _PARAGRAPH_KEY,
        "left_anti",
    )
    background = _select_background_examples(
        background_candidates, templates, background_paragraphs
    )
    labelled = (
        extract_features(notices)
        .join(notices.drop("text"), "doc_id")
        .unionByName(background)
    )
    examples = materialize(
        labelled.repartition(1).sortWithinPartitions("label", *_PARAGRAPH_KEY, "grams")
    )
    is_held_out = pmod("frame", lit(_CALIBRATION_FOLDS)) == _CALIBRATION_FOLDS - 1
    model = LicenseModel(
        families, *_fit_classifier(examples.filter(~is_held_out)), templates
    )
    return _calibrate_model(model, examples.filter(is_held_out))


def _sample_documents(docs: DataFrame, target_count: int) -> DataFrame:
    texts = select_id_and_text(docs)
    return texts.filter(
        xxhash64("doc_id") / 2.0**64 + 0.5 < target_count / max(texts.count(), 1)
    )


def _select_background_examples(
    paragraphs: DataFrame, templates: DataFrame, max_examples: int
) -> DataFrame:
    sampled = materialize(
        paragraphs.orderBy(xxhash64("paragraph", "doc_id")).limit(max_examples)
    )
    templates_by_ngram = broadcast(
        templates.select("wording", explode("wording").alias("gram"))
    )
    template_matches = (
        sampled.withColumn("gram", explode("grams"))
        .join(templates_by_ngram, "gram")
        .filter(_template_containment() > _SIMILARITY_THRESHOLD)
    )
    label_columns = {"label": lit(0), "frame": xxhash64(*_PARAGRAPH_KEY)}
    return sampled.join(template_matches, _PARAGRAPH_KEY, "left_anti").withColumns(
        label_columns
    )


def _fit_classifier(examples: DataFrame) -> tuple[DataFrame, list[float]]:
    terms = examples.withColumn("terms", col("grams").cast("array<string>"))
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", binary=True
    ).fit(terms)
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    lr_model = estimator.fit(vectorizer.transform(terms))
    term_weights = (
        (lr_model.coefficientMatrix.toArray().T * _FIXED_POINT_SCALE)
        .astype(int)
        .tolist()
    )
    rows = list(zip(map(int, vectorizer.vocabulary), term_weights, strict=True))
    weights = _create_literal_df(
        examples.sparkSession, "gram long, weights array<long>", rows
    )
    return weights, lr_model.interceptVector.toArray().tolist()


def _calibrate_model(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    scored = _with_logits(
        held_out.select(*_PARAGRAPH_KEY, "label", explode("grams").alias("gram")), model
    )
    search_grid = scored.withColumn(
        "temperature", explode(lit(_TEMPERATURES))
    ).withColumn("shift", explode(lit(_UNKNOWN_SHIFTS)))
    is_notice = col("label") > 0
    max_family_logit = array_max(F.slice("logits", 2, len(model.families)))
    logit = when(is_notice, get("logits", "label")).otherwise(max_family_logit)
    probability = _probability(logit, col("temperature"), col("shift"))
    loss = -log(
        greatest(when(is_notice, probability).otherwise(1 - probability), lit(1e-12))
    )
    losses = search_grid.groupBy("temperature", "shift").agg(
        F.round(avg(loss), 9).alias("loss")
    )
    best_params = losses.orderBy("loss", "temperature", "shift").first()
    return replace(
        model, temperature=best_params.temperature, unknown_shift=best_params.shift
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.2,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return each document's ``doc_id``, most probable confirmed licence and paragraph-level ``findings``.

    A paragraph ends at an empty line or a line that ends a sentence. Each family scoring at least ``min_probability``
    yields one finding per licence that the paragraph names or whose template it resembles. A name match has
    ``similarity`` 1 and is ``confirmed`` if its context declares the licence without negation or hedging. A template
    match is confirmed if the paragraph contains at least ``min_similarity`` of the template's n-grams. Ties in
    probability go to the earliest paragraph, then to the alphabetically last ``license_id``. If no finding is
    confirmed, as for null or empty text, ``license_family`` is ``unknown`` and ``license_id``, ``probability`` and
    ``similarity`` are null.

    Texts are never truncated. Rows with a null ``doc_id`` are dropped, and rows sharing an id are deduplicated by
    keeping the maximum text. Other columns are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_id(select_id_and_text(docs))
    family_keys = [*_PARAGRAPH_KEY, "family"]
    candidates = stage(
        _with_logits(_extract_ngrams(texts), model)
        .select(
            *_PARAGRAPH_KEY,
            "grams",
            posexplode("logits").alias("label", "logit"),
            "logits",
        )
        .withColumn(
            "probability",
            _probability(col("logit"), model.temperature, model.unknown_shift),
        )
        .filter((col("label") > 0) & (col("probability") >= min_probability))
        .select(
            *_PARAGRAPH_KEY,
            lit(model.families)[col("label")].alias("family"),
            "probability",
            "grams",
        )
    )
    template_scores = candidates.join(broadcast(model.templates), "family").withColumn(
        "similarity", _template_containment()
    )
    template_matches = template_scores.filter(
        col("similarity") >= min(_SIMILARITY_THRESHOLD, min_similarity)
    )
    candidate_docs = join_on_doc_id(
        texts, candidates.select("doc_id").distinct(), "left_semi"
    )
    name_matches = candidates.join(
        _find_cited_licenses(candidate_docs), family_keys
    ).withColumn("similarity", lit(1.0))
    is_confirmed = col("confirmed")
    findings = (
        template_matches.unionByName(name_matches, allowMissingColumns=True)
        .groupBy(*family_keys, "license_id", "probability")
        .agg(
            F.max("similarity").alias("similarity"),
            bool_or(coalesce("is_declared", col("similarity") >= min_similarity)).alias(
                "confirmed"
            ),
        )
    )
    finding = struct(*findings.drop("doc_id").columns)
    findings_by_doc = findings.groupBy("doc_id").agg(
        max_by(
            finding,
            when(is_confirmed, struct("probability", -col("paragraph"), "license_id")),
        ).alias("best"),
        sort_array(collect_list(finding)).alias("findings"),
    )
    return (
        texts.select("doc_id")
        .join(findings_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            coalesce("best.family", lit(UNKNOWN)).alias("license_family"),
            "best.license_id",
            "best.probability",
            "best.similarity",
            coalesce("findings", array()).alias("findings"),
        )
    )
